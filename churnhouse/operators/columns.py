"""Column validation and mapping to an expected schema."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from churnhouse.functions.headers import SourceLayout

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a dataset is missing columns required by its target."""


def require_columns(
    columns: Sequence[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise `MissingColumnsError`, naming the dataset and missing columns, unless `columns` has all of `required`."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks required columns: {', '.join(missing)}"
        )


def apply_layout(
    raw: DataFrame, layout: SourceLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns unchanged and the layout's columns as strings under their standard names.

    Columns with no matching header get the layout's default, and unknown headers are dropped.
    """
    headers = raw.columns
    require_columns(headers, keep, "The source")
    positions = layout.match(headers)
    log.info(
        "Column mapping: %s",
        {
            name: position and headers[position - 1]
            for name, position in positions.items()
        },
    )

    # Headers may repeat or differ only in case, so columns are addressed by position.
    indexed = raw.toDF(*(f"_{position}" for position in range(1, len(headers) + 1)))
    passthrough_columns = [indexed[headers.index(name)].alias(name) for name in keep]
    mapped_columns = [
        (indexed[position - 1] if position else lit(layout.defaults.get(name)))
        .cast("string")
        .alias(name)
        for name, position in positions.items()
    ]
    return indexed.select(*passthrough_columns, *mapped_columns)
