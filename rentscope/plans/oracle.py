"""All reference SQL statements, by query name."""

from __future__ import annotations

from rentscope.plans import baseline_jobs, market_jobs, pair_jobs, profile_jobs

ORACLE_SQL: dict[str, str] = {**pair_jobs.ORACLE_SQL, **profile_jobs.ORACLE_SQL, **baseline_jobs.ORACLE_SQL,
                              **market_jobs.ORACLE_SQL}
