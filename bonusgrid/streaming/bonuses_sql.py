"""DuckDB SQL for the final result of the streaming bonus job, identical to the batch query."""

from bonusgrid.plans.calculation.job_sql import BONUS_CALCULATION

STREAM_BONUS_CALCULATION = BONUS_CALCULATION
