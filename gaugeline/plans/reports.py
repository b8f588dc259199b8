"""Data quality reports and summary statistics for the sensor fleet."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics import fleet, outliers, quality, quantiles
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import LINES, table
from gaugeline.readings import has_finite_temperature


def feed_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count invalid, duplicate and out-of-order readings per sensor."""
    return quality.summarise_feed_quality(table(spark, tables))


FEED_QUALITY_REPORT_SQL = f"""
    WITH marked AS (
        SELECT *, max(usable) OVER (PARTITION BY id ORDER BY seq) AS newest
        FROM (SELECT *, if({sql.HAS_TIME}, ts, NULL) AS usable FROM sensor_readings))
    SELECT id, count(*) AS readings, count(*) - count(usable) AS bad_time,
        count(*) - count(*) FILTER (isfinite(temperature)) AS bad_temperature,
        count(*) - count(DISTINCT (ts, temperature)) AS repeats, count(*) FILTER (usable < newest) AS out_of_order,
        {sql.epoch_to_timestamp("min(usable)")} AS first_time, {sql.epoch_to_timestamp("max(usable)")} AS last_time
    FROM marked GROUP BY id
"""


def line_fault_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the malformed lines in each raw file by error type."""
    return quality.summarise_line_errors(table(spark, tables, LINES))


LINE_FAULT_REPORT_SQL = f"""
    SELECT file_name, count(*) AS lines, count(*) FILTER (error = 'too_few_fields') AS too_few_fields,
        count(*) FILTER (error = 'bad_timestamp') AS bad_timestamp,
        count(*) FILTER (error = 'bad_temperature') AS bad_temperature,
        min(seq) FILTER (error IS NOT NULL) AS first_bad_seq
    FROM {sql.parsed_lines("sensor_lines")} GROUP BY file_name
"""


def id_word_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate readings by the words in their sensor ids."""
    return fleet.summarise_id_words(table(spark, tables))


ID_WORD_ROLLUP_SQL = """
    SELECT word, count(DISTINCT id) AS sensors, count(*) AS readings,
        avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature
    FROM (SELECT *, unnest(list_distinct(string_split(id, '_'))) AS word FROM sensor_readings)
    WHERE word != '' GROUP BY word
"""


def id_hash_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find sensors whose scaled id hashes collide."""
    return fleet.find_hash_collisions(table(spark, tables), factor=1.23)


ID_HASH_COLLISIONS_SQL = f"""
    WITH sensors AS (SELECT id, count(*) AS readings FROM sensor_readings WHERE id IS NOT NULL GROUP BY id)
    SELECT id, hash_code, count(*) OVER (PARTITION BY hash_code) AS sharing, readings
    FROM {sql.with_hash_code("sensors")} QUALIFY sharing > 1
"""


def approx_temperature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each sensor's median, 95th and 99th percentile temperature."""
    finite_readings = table(spark, tables).where(has_finite_temperature())
    return quantiles.approx_quantiles(
        finite_readings, ["id"], "temperature", p50=0.5, p95=0.95, p99=0.99
    )


def clipped_average(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's average temperature after removing outliers by sigma clipping."""
    return outliers.sigma_clipped_averages(table(spark, tables))


CLIPPING_PASSES = ", ".join(
    f"""pass_{n + 1} AS (
        SELECT * FROM pass_{n} WINDOW w AS (PARTITION BY id)
        QUALIFY abs(temperature - avg(temperature) OVER w) <= 3 * stddev_pop(temperature) OVER w + 1e-9)"""
    for n in range(10)
)
CLIPPED_AVERAGE_SQL = f"""
    WITH pass_0 AS (SELECT id, temperature, count(*) OVER (PARTITION BY id) AS n FROM {sql.MEASUREMENTS}),
    {CLIPPING_PASSES}
    SELECT id, count(*) AS kept, n - count(*) AS removed, avg(temperature) AS avg_temperature
    FROM pass_10 GROUP BY id, n
"""
