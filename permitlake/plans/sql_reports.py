"""The two sample reports as Spark SQL over a catalog warehouse (see ``CatalogWarehouse``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Average monthly premium per category, cheapest first; each month weighs the same.
PREMIUM_BY_CATEGORY = """
SELECT c.category_code,
       CAST(ROUND(AVG(f.average_premium_monthly), 2) AS DOUBLE) AS average_monthly_premium,
       CAST(ROW_NUMBER() OVER (ORDER BY AVG(f.average_premium_monthly) ASC NULLS LAST,
                               c.category_code) AS INT) AS sort_position
FROM {db}.fact_monthly AS f
JOIN {db}.category_dim AS c ON f.category_id = c.category_id
GROUP BY c.category_code
"""

# Category A models in the two lowest emission bands.
RECOMMENDED_MODELS = """
SELECT r.band, r.car_model, c.category_code
FROM {db}.car_reference AS r
JOIN {db}.category_dim AS c ON r.category_id = c.category_id
WHERE c.category_code = 'Category A' AND r.band IN ('A1', 'A2')
"""


def run_sample_reports(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame]:
    """Runs both reports against the loaded tables of ``database``; a missing table raises."""
    first = spark.sql(PREMIUM_BY_CATEGORY.format(db=database))
    second = spark.sql(RECOMMENDED_MODELS.format(db=database))
    return first, second
