"""Admin summary metrics and data quality constraints for the stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.quality import count_rule_violations, max_length, not_null, unique
from caudal.operators.unions import union_with_label, union_all
from caudal.plans.analyses import record_counts
from caudal.plans.leads import REQUIRED_FIELDS, count_leads

# Unique key, not-null and maximum length constraints from the table schemas.
LEAD_RULES = [
    *map(not_null, REQUIRED_FIELDS),
    unique("id"),
    *(max_length(name, 100) for name in ("nombre", "email", "empresa", "interes")),
    max_length("status", 20),
]
ANALYSIS_KEY_RULES = [not_null("id"), not_null("alcaldia"), unique("id")]

RULES_BY_TABLE = {
    "leads": LEAD_RULES,
    "lead_forms": LEAD_RULES,
    "anomalias": [*ANALYSIS_KEY_RULES, max_length("alcaldia", 50)],
}


def build_admin_summary(analyses: DataFrame, leads: DataFrame) -> DataFrame:
    """Return a single row with counts of analyses, anomalies, pending leads and total leads."""
    counts = union_all(record_counts(analyses), count_leads(leads))
    return counts.agg(*[F.sum(name).alias(name) for name in counts.columns])


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and rule with its violation count."""
    results_by_table = {
        name: count_rule_violations(df, RULES_BY_TABLE[name])
        for name, df in tables.items()
    }
    return union_with_label("table_name", results_by_table)
