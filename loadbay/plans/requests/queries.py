"""Entry points for request jobs and reports. Each reads a data directory and writes only to a workspace."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.profile import profile_columns
from loadbay.plans.requests import extracts, incidents, models, reports, updates
from loadbay.plans.requests.fields import INITIAL_CUTOFF
from loadbay.plans.transfers import export_since
from loadbay.schemas import REQUEST_CORRECTIONS, REQUESTS
from loadbay.sinks.csv import parse_header_names
from loadbay.sources.csv import read_csv
from loadbay.sources.tables import dataset_path, read_dataset, sql_query
from loadbay.workspace import Workspace

CUTOFF_ZONES = ("UTC", "Asia/Kolkata", "Europe/Berlin", "America/New_York")

# Maps internal column names to the names that downstream consumers of the extract expect.
_PUBLISHED_COLUMN_NAMES = {
    "last_updat_date": "last_update_date",
    "lat": "latitude",
    "long": "longitude",
}
PUBLISHED_HEADER = ", ".join(
    _PUBLISHED_COLUMN_NAMES.get(name, name) for name in REQUESTS.names
)

REQUESTS_BY_CHANNEL = """
    SELECT complaint, source, count(*) AS row_count, count(DISTINCT unique_key) AS requests,
           max(created_date) AS last_created
    FROM IDENTIFIER(:requests)
    WHERE status = :status AND created_date >= :since
    GROUP BY complaint, source
"""


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "service_requests")


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "request_updates")


def export_requests_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the requests created since the initial cutoff and read them back."""
    source = dataset_path(data_dir, "service_requests")
    prefix = Workspace(spark).folder("extract")
    return read_csv(
        spark, export_since(spark, source, INITIAL_CUTOFF, prefix), REQUESTS
    )


def export_requests_since_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental extracts, up to 2021-12-01 and then 2022-01-01, and union their rows."""
    workspace = Workspace(spark)
    source = dataset_path(data_dir, "service_requests")
    run_log = workspace.copy_of(
        read_dataset(spark, data_dir, "extract_runs"), "extract_runs"
    )

    def run_extract(extract_no: int, until: datetime) -> DataFrame:
        folder = extracts.export_since_last_run(
            spark, source, run_log, workspace.folder("extract"), until
        )
        return read_csv(spark, folder, REQUESTS).select(
            F.lit(extract_no).alias("extract_no"),
            "unique_key",
            "complaint",
            "status",
            "created_date",
        )

    first_extract = run_extract(1, datetime(2021, 12, 1, tzinfo=UTC))
    return first_extract.unionByName(run_extract(2, datetime(2022, 1, 1, tzinfo=UTC)))


def export_request_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inserts and updates that fall behind the extract watermark and read them back."""
    runs = read_dataset(spark, data_dir, "extract_runs")
    prefix = Workspace(spark).folder("changes")
    requests = _read_requests(spark, data_dir)
    update_feed = _read_updates(spark, data_dir)
    folder = extracts.export_corrections(requests, update_feed, runs, prefix)
    return read_csv(spark, folder, REQUEST_CORRECTIONS)


def export_requests_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all requests partitioned by month and return the manifest."""
    source = dataset_path(data_dir, "service_requests")
    folder = Workspace(spark).folder("export")
    return extracts.export_by_month(spark, source, folder)


def upsert_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into a copy of the requests table and return the result."""
    table = Workspace(spark).copy_of(_read_requests(spark, data_dir), "requests")
    return updates.merge_updates(_read_updates(spark, data_dir), table)


def requests_feed_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merged requests since the initial cutoff with the published header and read them back."""
    workspace = Workspace(spark)
    table = workspace.copy_of(_read_requests(spark, data_dir), "requests")
    update_feed = _read_updates(spark, data_dir)
    prefix = workspace.folder("extract")
    folder = extracts.merge_and_export(
        update_feed, table, INITIAL_CUTOFF, prefix, PUBLISHED_HEADER
    )
    schema = (
        spark.table(table)
        .toDF(*parse_header_names(PUBLISHED_HEADER, len(REQUESTS)))
        .schema
    )
    return read_csv(spark, folder, schema, enforceSchema="false")


def request_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the update feed would apply."""
    return updates.field_changes(
        _read_requests(spark, data_dir), _read_updates(spark, data_dir)
    )


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of status intervals for each request."""
    table = Workspace(spark).table("status_history")
    updates.write_status_history(
        _read_requests(spark, data_dir), _read_updates(spark, data_dir), table
    )
    return spark.table(table)


def parameterized_request_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed requests since the initial cutoff by complaint and source, using parameterized SQL."""
    table = Workspace(spark).attach(data_dir, "service_requests")
    parameters = {"requests": table, "status": "Closed", "since": INITIAL_CUTOFF}
    return sql_query(spark, REQUESTS_BY_CHANNEL, parameters)


def requests_since_zoned_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare extract coverage with the initial cutoff read as local time in each of ``CUTOFF_ZONES``."""
    naive_cutoff = INITIAL_CUTOFF.replace(tzinfo=None)
    return reports.zoned_cutoffs(
        _read_requests(spark, data_dir), naive_cutoff, CUTOFF_ZONES
    )


def profile_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each request column for nulls, distinct values, empty strings and maximum length."""
    return profile_columns(_read_requests(spark, data_dir))


def request_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resolution times per complaint type."""
    return reports.resolution_times(_read_requests(spark, data_dir))


def request_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests opened, closed and still open per district and day."""
    return reports.daily_backlog(_read_requests(spark, data_dir))


def request_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten map tiles by request count."""
    return reports.hotspots(_read_requests(spark, data_dir))


def nearby_duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of requests with the same complaint, within 100 metres and 24 hours."""
    return incidents.nearby_duplicates(_read_requests(spark, data_dir))


def request_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to an incident."""
    return incidents.incident_groups(_read_requests(spark, data_dir))


def predict_request_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution time in hours for each request created since the initial cutoff."""
    return models.resolution_forecast(_read_requests(spark, data_dir))


def cluster_request_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests with valid coordinates into twelve service areas."""
    return models.service_areas(_read_requests(spark, data_dir))
