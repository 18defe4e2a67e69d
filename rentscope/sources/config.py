"""Configuration tables: column policy, keyword flags and the tuning space.

These tables are small and fixed in size (one row per attribute, flag term
or parameter), so they are read to the driver once and turned into column
expressions.  Their size is checked so that a wrong path cannot pull a large
table to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CONFIG_ROWS = 10_000


def _collect_small(df: DataFrame, what: str):
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a configuration table")
    return rows


@dataclass(frozen=True)
class FillRule:
    """One attribute's rule in a column policy."""

    attribute: str
    rule: str  # keep, delete, mean, median, mode, constant, ratio, group_mean
    position: int
    fill_value: str | None = None
    group_column: str | None = None
    base_column: str | None = None


@dataclass(frozen=True)
class ColumnPolicy:
    """Ordered rules for one policy; rules run in position order."""

    name: str
    rules: tuple[FillRule, ...]

    @property
    def deleted(self) -> set[str]:
        return {r.attribute for r in self.rules if r.rule == "delete"}

    @property
    def kept_attributes(self) -> list[str]:
        """Attributes not deleted, in rule order."""
        return [r.attribute for r in self.rules if r.rule != "delete"]


def read_policy(fill_rules: DataFrame, policy: str) -> ColumnPolicy:
    rows = _collect_small(fill_rules.where(F.col("policy") == policy), "fill_rules")
    seen: dict[tuple, FillRule] = {}
    for r in rows:
        rule = FillRule(
            attribute=r["attribute"], rule=r["rule"], position=int(r["position"]),
            fill_value=r["fill_value"], group_column=r["group_column"], base_column=r["base_column"],
        )
        seen[(rule.position, rule.attribute)] = rule  # copies of one rule collapse
    rules = tuple(sorted(seen.values(), key=lambda r: (r.position, r.attribute)))
    if not rules:
        raise ValueError(f"no rules for policy {policy!r}")
    return ColumnPolicy(policy, rules)


@dataclass(frozen=True)
class Flag:
    name: str
    position: int
    source_column: str
    terms: tuple[str, ...] = field(default_factory=tuple)


def read_flags(flag_terms: DataFrame) -> list[Flag]:
    rows = _collect_small(flag_terms, "flag_terms")
    by_flag: dict[str, dict] = {}
    for r in rows:
        entry = by_flag.setdefault(r["flag"], {"position": int(r["position"]),
                                               "source": r["source_column"], "terms": []})
        if r["term"] not in entry["terms"]:
            entry["terms"].append(r["term"])
    flags = [Flag(name, e["position"], e["source"], tuple(sorted(e["terms"])))
             for name, e in by_flag.items()]
    return sorted(flags, key=lambda f: (f.position, f.name))


@dataclass(frozen=True)
class SearchParameter:
    name: str
    low: float
    high: float
    log_scale: bool
    integer: bool


def read_search_space(tuning_space: DataFrame) -> list[SearchParameter]:
    rows = _collect_small(tuning_space, "tuning_space")
    params = [SearchParameter(r["parameter"], float(r["low"]), float(r["high"]),
                              bool(r["log_scale"]), bool(r["integer"])) for r in rows]
    return sorted(params, key=lambda p: p.name)
