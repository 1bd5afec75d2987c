"""Load dealer deliveries. A delivery has at most one sheet per source, any of which may be missing or invalid.

All deliveries are processed in the same jobs, and failures are isolated per delivery. The outcome of each file and
delivery is recorded in two ledger tables, since there may be far too many to log. The delivery ledger also stores a
digest of each delivery's files, which later runs use to distinguish corrections from duplicate deliveries.
"""

import datetime
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from churnhouse.functions.dates import date_key
from churnhouse.model import (
    CSV,
    DELIVERY_LEDGER,
    FILE_LEDGER,
    PORTAL,
    STAGING,
    WORKBOOK,
)
from churnhouse.operators.dedupe import first_per_key, last_per_key
from churnhouse.operators.joins import lookup_join, union_by_name
from churnhouse.scratch import materialize, temporary_folder
from churnhouse.session import run_concurrently
from churnhouse.sources import workbooks as dealer_files
from churnhouse.sources.extracts import Sources, read_table
from churnhouse.sources.layouts import (
    CORE_SOURCES,
    ID_LAYOUT,
    LAYOUTS,
    SOURCE_NAMES,
    STAGING_LAYOUT,
)
from churnhouse.sources.sheets import (
    column_mapping,
    from_portal,
    apply_layout,
    filter_by_source,
    explode_rows,
    select_sheet_metadata,
)
from churnhouse.sources.workbooks import extract_workbooks, with_path
from churnhouse.warehouse.kpi_view import create_star
from churnhouse.warehouse.members import extract_customer_ids, with_attributes
from churnhouse.warehouse.promotion import promote, promote_appending
from churnhouse.warehouse.staging import clean, is_misfit, new_load_id
from churnhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_FAILURES = {
    "no_data": "neither the core nor the fallback workbook has data rows",
    "no_columns": "no header matches a staging column",
    "misfit": "a row does not fit the staging columns",
}


class NothingStagedError(ValueError):
    """Raised when there are no deliveries or every delivery fails."""


@dataclass(frozen=True)
class Channel:
    """An ingestion channel for dealer deliveries.

    Attributes:
        name: Value of the `channel` column in the staging and fact tables.
        read: Lists the channel's files, given a session and a folder.
        decode: Decodes those files into sheets.
        skips_misfits: Whether to drop rows that violate the staging schema instead of failing their delivery.
    """

    name: str
    read: Callable[..., DataFrame]
    decode: Callable[[DataFrame], DataFrame]
    skips_misfits: bool = False


def _read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    uploads = read_table(spark, folder, "portal_sheets")
    return with_path(
        uploads.selectExpr(
            "*", "sheet_id AS file_id", "to_json(struct(headers, cell_rows)) AS content"
        )
    )


WORKBOOKS = Channel(
    WORKBOOK, dealer_files.read_workbook_folder, dealer_files.decode_workbooks
)
CSV_FILES = Channel(
    CSV, dealer_files.read_csv_deliveries, dealer_files.decode_csv_files
)
UPLOADS = Channel(
    PORTAL,
    _read_uploads,
    lambda uploads: from_portal(uploads.drop("content")),
    skips_misfits=True,
)


def stage_workbooks(
    warehouse: Warehouse,
    workbooks: DataFrame | str,
    channel: Channel = WORKBOOKS,
    *,
    append: bool = False,
    require_any: bool = False,
) -> int:
    """Create the warehouse if needed and stage each delivery's core or fallback workbook.

    Staging is all-or-nothing per delivery. A previously staged delivery is skipped if its files are unchanged.
    Otherwise its rows are replaced; if the correction fails, the existing rows are retained.

    Args:
        warehouse: The target warehouse.
        workbooks: A folder or DataFrame of the channel's files.
        channel: The ingestion channel, which determines how files are read and how rows are tagged.
        append: Whether to append every delivery's rows, even if they are already staged.
        require_any: Whether to raise if none of the deliveries is staged by this or a previous run.

    Returns:
        The number of rows staged by this run.

    Raises:
        NothingStagedError: If `require_any` is not met. The ledgers record the failure reasons.
    """
    files = _resolve_files(warehouse, workbooks, channel)
    with temporary_folder(warehouse.spark) as temp_dir:
        pending, pending_files = _find_pending_deliveries(
            warehouse, files, channel, temp_dir, append
        )
        sheets = extract_workbooks(
            filter_by_source(pending_files, CORE_SOURCES), temp_dir, channel.decode
        )
        staged_count = _stage_sheets(
            warehouse, pending, sheets, channel, temp_dir, append
        )
        if (
            require_any
            and not staged_count
            and files.join(pending, "delivery_id", "left_anti").isEmpty()
        ):
            raise NothingStagedError(
                f"No delivery has a usable core or fallback file; see {DELIVERY_LEDGER.name}."
            )
    return staged_count


def promote_workbooks(
    warehouse: Warehouse,
    workbooks: DataFrame | str,
    append_as: datetime.date | None = None,
    channel: Channel = WORKBOOKS,
    **match_options: bool,
) -> int:
    """Promote a channel's staged rows with dimensions from its files, and return the number of facts inserted.

    If `append_as` is set, all staged rows are appended under that date using `promote_appending`. Otherwise
    `match_options` (`ignore_case`, `as_of`) are passed to `promote`.
    """
    files = filter_by_source(
        _resolve_files(warehouse, workbooks, channel), list(LAYOUTS)
    )
    with temporary_folder(warehouse.spark) as temp_dir:
        sources = build_dimension_sources(
            extract_workbooks(files, temp_dir, channel.decode, by_source=True)
        )
        if append_as:
            return promote_appending(warehouse, sources, append_as)
        return promote(warehouse, sources, channel=channel.name, **match_options)


def load_star(
    warehouse: Warehouse, workbooks: DataFrame | str, channel: Channel = WORKBOOKS
) -> int:
    """Stage and promote the deliveries, decoding each file once. Return the number of facts inserted."""
    files = _resolve_files(warehouse, workbooks, channel)
    with temporary_folder(warehouse.spark) as temp_dir:
        sheets = extract_workbooks(
            filter_by_source(files, list(LAYOUTS)),
            temp_dir,
            channel.decode,
            by_source=True,
        )
        pending, pending_files = _find_pending_deliveries(
            warehouse, files, channel, temp_dir
        )
        pending_sheets = (
            sheets
            if pending_files is files
            else sheets.join(pending, "delivery_id", "left_semi")
        )
        _stage_sheets(warehouse, pending, pending_sheets, channel, temp_dir)
        return promote(warehouse, build_dimension_sources(sheets), channel=channel.name)


def build_dimension_sources(sheets: DataFrame) -> Sources:
    """Return the source rows for the dimensions. Auxiliary sheets are included even if their delivery failed."""
    main_sheets = filter_by_source(sheets, CORE_SOURCES).join(
        _select_main_sheets(select_sheet_metadata(sheets)), "sheet_id", "left_semi"
    )
    auxiliary_sources = [name for name in LAYOUTS if name not in CORE_SOURCES]
    source_dfs = {
        name: apply_layout(filter_by_source(sheets, [name]), LAYOUTS[name])
        for name in auxiliary_sources
    }
    return Sources(
        core=apply_layout(main_sheets, LAYOUTS["core"]),
        customers=_extract_customer_ids(sheets),
        **source_dfs,
    )


def validate_sheets(sheets: DataFrame, channel: Channel = WORKBOOKS) -> DataFrame:
    """Return a file ledger row and `date_sk` for each core sheet. Valid sheets have `staged` as their `outcome`."""
    invalid_counts = (
        apply_layout(sheets, STAGING_LAYOUT)
        .groupBy("sheet_id")
        .agg(count_if(is_misfit()).alias("misfit_rows"))
    )
    reject_condition = (
        "misfit_rows = row_count" if channel.skips_misfits else "misfit_rows > 0"
    )
    reject_reason = expr(
        f"CASE WHEN misfit_rows IS NULL THEN 'no_columns' WHEN {reject_condition} THEN 'misfit' END"
    )
    ledger_columns = {
        "outcome": coalesce(_no_rows_reason(), reject_reason, lit("staged")),
        "column_mapping": column_mapping(STAGING_LAYOUT),
        "date_sk": date_key("load_date"),
        "channel": lit(channel.name),
    }
    validated = (
        select_sheet_metadata(sheets)
        .join(invalid_counts, "sheet_id", "left")
        .withColumns(ledger_columns)
    )
    return validated.select(*FILE_LEDGER.columns, "date_sk")


def extract_accepted_facts(
    sheets: DataFrame, ledger: DataFrame, channel: Channel = WORKBOOKS
) -> DataFrame:
    """Return the cleaned rows of the sheets marked `staged` in `ledger`, with a new `load_id` per sheet."""
    accepted = sheets.join(ledger.filter("outcome = 'staged'"), "sheet_id", "left_semi")
    lineage_columns = {"channel": lit(channel.name), "load_id": new_load_id("sheet_id")}
    return clean(apply_layout(accepted, STAGING_LAYOUT)).withColumns(lineage_columns)


def build_source_inventory(files: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the status of each of the seven sources per delivery: missing, unreadable, empty or loaded."""
    expected = (
        files.select("delivery_id")
        .distinct()
        .withColumn("source_name", explode(lit(list(SOURCE_NAMES))))
    )
    join_keys = ["delivery_id", "source_name"]
    received = first_per_key(
        select_sheet_metadata(sheets).select(
            *join_keys, "sheet_id", "error", "row_count"
        ),
        join_keys,
        ["sheet_id"],
    )
    outcome = coalesce(
        when(isnull("sheet_id"), "missing"), _no_rows_reason(), lit("loaded")
    )
    core_priority = when(col("row_count") > 0, _core_source_priority())
    is_main_sheet = core_priority == F.min(core_priority).over(
        Window.partitionBy("delivery_id")
    )
    return expected.join(received, join_keys, "left").select(
        *join_keys,
        col("sheet_id").alias("file_id"),
        outcome.alias("outcome"),
        zeroifnull("row_count").alias("row_count"),
        is_main_sheet.eqNullSafe(True).alias("used_as_core"),
    )


def extract_sources(files: DataFrame, raw_folder: str) -> DataFrame:
    """Write the seven sources' raw rows to a new folder, partitioned by source, and return the source inventory."""
    sheets = extract_workbooks(filter_by_source(files, SOURCE_NAMES))
    raw_rows = explode_rows(sheets).drop("row_count", "error")
    inventory, _ = run_concurrently(
        files.sparkSession,
        lambda: materialize(build_source_inventory(files, sheets)),
        lambda: raw_rows.write.partitionBy("source_name").parquet(raw_folder),
    )
    for source_name, delivery_count in (
        inventory.filter("outcome = 'missing'").groupBy("source_name").count().collect()
    ):
        log.warning(
            "%d deliveries lack the %s workbook, which counts as empty.",
            delivery_count,
            source_name,
        )
    return inventory


def build_delivery_customers(sheets: DataFrame) -> DataFrame:
    """Build customer dimension rows separately for each delivery."""
    demographics = apply_layout(
        filter_by_source(sheets, ["demographics"]), LAYOUTS["demographics"]
    )
    return with_attributes(
        extract_customer_ids(_extract_customer_ids(sheets), ["delivery_id"]),
        demographics,
        ["delivery_id"],
    )


def _extract_customer_ids(sheets: DataFrame) -> DataFrame:
    """Return each delivery's IDs from its main sheet if that has an ID column, else from demographics, never both."""
    metadata = select_sheet_metadata(sheets).withColumn(
        "has_ids", isnotnull(ID_LAYOUT.positions[0])
    )
    id_sheets = (
        _select_main_sheets(metadata, "has_ids")
        .filter("has_ids")
        .selectExpr("delivery_id", "sheet_id AS id_sheet")
    )
    candidates = filter_by_source(sheets, [*CORE_SOURCES, "demographics"]).join(
        id_sheets, "delivery_id", "left"
    )
    return apply_layout(
        candidates.filter(
            "coalesce(sheet_id = id_sheet, source_name = 'demographics')"
        ),
        ID_LAYOUT,
    )


def _resolve_files(
    warehouse: Warehouse, workbooks: DataFrame | str, channel: Channel
) -> DataFrame:
    return (
        channel.read(warehouse.spark, workbooks)
        if isinstance(workbooks, str)
        else workbooks
    )


def _find_pending_deliveries(
    warehouse: Warehouse,
    files: DataFrame,
    channel: Channel,
    temp_dir: str,
    append: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the unstaged or changed deliveries, with `earlier_date_sk` if previously staged, and their files."""
    received_sources = collect_set(
        when(col("source_name").isin(*SOURCE_NAMES), col("source_name"))
    )
    file_hashes = sort_array(
        collect_set(
            struct("source_name", "load_date", sha2("content", 256).alias("sha"))
        )
    )
    by_delivery = with_path(files).groupBy(
        "delivery_id", lit(channel.name).alias("channel")
    )
    deliveries = by_delivery.agg(
        F.min(regexp_extract("path", "^(.*)/", 1)).alias("folder"),
        array_except(lit(list(SOURCE_NAMES)), received_sources).alias(
            "missing_sources"
        ),
        sha2(to_json(file_hashes), 256).alias("digest"),
    )
    if append or not warehouse.has_files(DELIVERY_LEDGER):
        return deliveries.withColumn("earlier_date_sk", lit(None).cast("bigint")), files

    staged_entries = warehouse.read(DELIVERY_LEDGER, channel=channel.name).filter(
        "outcome = 'staged'"
    )
    latest_entries = last_per_key(staged_entries, ["delivery_id"], ["entry_no"])
    previous = latest_entries.selectExpr(
        "delivery_id", "digest AS earlier_digest", "date_sk AS earlier_date_sk"
    )
    joined = deliveries.join(previous, "delivery_id", "left")
    pending = materialize(
        joined.filter("digest IS DISTINCT FROM earlier_digest"), temp_dir
    )
    return pending, files.join(pending, "delivery_id", "left_semi")


def _stage_sheets(
    warehouse: Warehouse,
    pending: DataFrame,
    sheets: DataFrame,
    channel: Channel,
    temp_dir: str,
    append: bool = False,
) -> int:
    spark = warehouse.spark
    candidates = filter_by_source(sheets, CORE_SOURCES)
    validated, _ = run_concurrently(
        spark,
        lambda: materialize(validate_sheets(candidates, channel), temp_dir),
        lambda: create_star(warehouse),
    )
    accepted_count = expr("IF(outcome = 'staged', row_count - misfit_rows, 0)")
    non_empty = validated.filter("row_count > 0").withColumn(
        "staged_rows", accepted_count
    )
    entries = pending.join(
        _select_main_sheets(non_empty, "outcome", "date_sk", "staged_rows"),
        "delivery_id",
        "left",
    )
    deliveries = materialize(
        entries.fillna({"outcome": "no_data", "staged_rows": 0}), temp_dir
    )

    facts = extract_accepted_facts(candidates, deliveries, channel)
    if append or not warehouse.has_files(STAGING):
        staged_count = warehouse.append(STAGING, facts).rows
    else:
        staged_count = _replace_deliveries(
            warehouse, facts, deliveries.filter("outcome = 'staged'"), channel
        )

    # Write the ledgers after staging, so a delivery recorded as staged is always complete.
    selected = deliveries.selectExpr("sheet_id", "true AS chosen").dropna()
    outcome = expr("IF(outcome = 'staged' AND chosen IS NULL, 'not_needed', outcome)")
    run_concurrently(
        spark,
        lambda: warehouse.append(
            FILE_LEDGER,
            validated.join(selected, "sheet_id", "left").withColumn("outcome", outcome),
        ),
        lambda: warehouse.append(DELIVERY_LEDGER, deliveries),
        lambda: _log_files(validated),
        lambda: _log_deliveries(deliveries),
    )
    return staged_count


def _replace_deliveries(
    warehouse: Warehouse, facts: DataFrame, accepted: DataFrame, channel: Channel
) -> int:
    """Replace the accepted deliveries' staged rows with `facts`, rewriting only the affected date partitions.

    Existing rows are looked up in staging because the ledger does not record rows left by an interrupted run.
    """
    dates = (
        accepted.select(explode(array("date_sk", "earlier_date_sk")))
        .dropna()
        .distinct()
        .collect()
    )
    replaced_ids = accepted.selectExpr("delivery_id", "true AS is_replaced")
    existing = warehouse.read(STAGING, [row[0] for row in dates], channel.name)
    flagged = lookup_join(existing, replaced_ids, ["delivery_id"], spread_by=["row_id"])
    date_counts = (
        flagged.groupBy("date_sk")
        .agg(F.count("is_replaced"), count_if(isnull("is_replaced")))
        .collect()
    )
    retained_counts = {
        date_sk: retained for date_sk, replaced, retained in date_counts if replaced
    }
    if not retained_counts:
        return warehouse.append(STAGING, facts).rows
    is_rewritten = col("date_sk").isin(list(retained_counts))
    rewritten = union_by_name([flagged.filter("is_replaced IS NULL"), facts]).filter(
        is_rewritten
    )
    staged_count = warehouse.replace_partitions(STAGING, rewritten).rows - sum(
        retained_counts.values()
    )
    return staged_count + warehouse.append(STAGING, facts.filter(~is_rewritten)).rows


def _select_main_sheets(metadata: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each delivery's main `sheet_id`: the core sheet if it has rows, otherwise the fallback sheet."""
    candidates = metadata.filter(
        "(source_name = 'core' AND row_count > 0) OR source_name = 'fallback'"
    )
    ranked = candidates.select(
        "delivery_id", "sheet_id", *extra_columns, _core_source_priority().alias("rank")
    )
    return first_per_key(ranked, ["delivery_id"], ["rank", "sheet_id"]).drop("rank")


def _core_source_priority() -> Column:
    return nullifzero(array_position(lit(list(CORE_SOURCES)), col("source_name")))


def _no_rows_reason() -> Column:
    return expr(
        "CASE WHEN error IS NOT NULL THEN 'unreadable' WHEN row_count = 0 THEN 'empty' END"
    )


def _log_files(validated: DataFrame) -> None:
    totals = (zeroifnull(F.sum(name)) for name in ("row_count", "misfit_rows"))
    file_count, row_count, invalid_count = validated.agg(F.count("*"), *totals).first()
    log.info(
        "Read %d rows from %d workbooks; their column mappings are in %s.",
        row_count,
        file_count,
        FILE_LEDGER.name,
    )
    if invalid_count:
        log.warning(
            "%d rows do not fit the staging columns; %s counts them per file.",
            invalid_count,
            FILE_LEDGER.name,
        )


def _log_deliveries(deliveries: DataFrame) -> None:
    findings = deliveries.withColumn(
        "finding", explode(array_append("missing_sources", col("outcome")))
    )
    summary = findings.groupBy("finding").agg(
        F.count("*"), F.min("folder"), F.count("earlier_date_sk")
    )
    for finding, count, example_folder, correction_count in sorted(summary.collect()):
        if finding in _FAILURES:
            log.warning(
                "%d deliveries, such as %s, staged nothing: %s.",
                count,
                example_folder,
                _FAILURES[finding],
            )
            if correction_count:
                log.warning(
                    "%d of them are refused corrections, whose earlier rows stay.",
                    correction_count,
                )
        elif finding == "staged" and correction_count:
            log.info(
                "%d corrected deliveries replaced their earlier rows.", correction_count
            )
        elif finding in SOURCE_NAMES:
            log.warning(
                "%d deliveries, such as %s, lack the %s workbook.",
                count,
                example_folder,
                finding,
            )
