"""Per-row jobs whose failures become status rows instead of stopping the run.

``fault_isolated_map`` runs a caller's Python function on every row across the
executors (Arrow batches through ``mapInArrow``). A row whose function raises
one of the captured exception types yields a ``failed`` row with the error
text. Any other exception fails the task, and so the job, as Spark would
without this wrapper. Failed rows are not retried. Spark may still rerun a
whole task after an executor loss, so the function's side effects must be
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.shipping import ship_to_workers

SUCCESS = "success"
FAILED = "failed"


class RowJobError(Exception):
    """A row's job could not be done; captured as a failed outcome by default."""


def fault_isolated_map(
    df: DataFrame,
    fn: Callable[[dict], dict | None],
    results: T.StructType,
    keep: Sequence[str],
    captured: tuple[type[BaseException], ...] = (RowJobError,),
) -> DataFrame:
    """Run ``fn`` on every row; return ``(*keep, status, *results, error)``.

    ``fn`` gets the row as a dict and returns a dict holding the ``results``
    fields. On success ``status`` is ``'success'`` and ``error`` null. On a
    captured exception ``status`` is ``'failed'``, the result fields are null
    and ``error`` holds the exception's type and message.
    """
    ship_to_workers(df.sparkSession)
    keep = list(keep)
    names = [f.name for f in results.fields]
    schema = T.StructType(
        [df.schema[c] for c in keep]
        + [T.StructField("status", T.StringType(), False)]
        + list(results.fields)
        + [T.StructField("error", T.StringType(), True)]
    )
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                record = {c: row[c] for c in keep}
                try:
                    produced = fn(row) or {}
                except captured as exc:
                    record.update({n: None for n in names})
                    record.update(status=FAILED, error=f"{type(exc).__name__}: {exc}")
                else:
                    record.update({n: produced.get(n) for n in names})
                    record.update(status=SUCCESS, error=None)
                out.append(record)
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The successful rows and the failed rows as two separate row sets."""
    status = F.col("status")
    return outcomes.where(status == F.lit(SUCCESS)), outcomes.where(status == F.lit(FAILED))
