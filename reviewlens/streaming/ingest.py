"""Streaming ingestion of the review feed.

``start_ingest`` reads feed files as a stream with an explicit schema, splits
valid lines from invalid ones, and runs two checkpointed queries:

* records: valid lines with re-sends removed, appended to a Parquet table;
* rejects: invalid lines with their reason, appended to a quarantine table.

Re-send removal is keyed streaming state: lines are grouped by a SHA-256 of
their text, and the state remembers every text already emitted, so a re-send
arriving in any later micro-batch is dropped, and of several copies in one
micro-batch the smallest line_no is kept. File sinks and state are both
recorded in the checkpoint, so a stopped query resumes without loss or
duplicates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

from reviewlens.sources.schemas import FEED_RECORD_SCHEMA, REVIEW_FEED_SCHEMA
from reviewlens.session import path_exists
from reviewlens.streaming.feed import classify_lines

RECORD_SCHEMA = StructType([REVIEW_FEED_SCHEMA["line_no"], REVIEW_FEED_SCHEMA["arrived_at"],
                            *[StructField(f.name, f.dataType, True) for f in FEED_RECORD_SCHEMA.fields]])
RECORD_OUTPUT = [f.name for f in RECORD_SCHEMA.fields]
LINE_COLUMNS = [f.name for f in REVIEW_FEED_SCHEMA.fields]
REJECT_COLUMNS = ["line_no", "arrived_at", "value", "reason"]


# The state functions below run in Python workers; shipping them by value means
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def read_feed_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Feed files in ``source_dir`` as a stream, with the explicit feed schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(REVIEW_FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _keep_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the copy with the smallest line_no unless the text was seen before.

    Chunks of the group are scanned one at a time, keeping only the current
    first copy, so a line re-sent any number of times needs one chunk of memory.
    """
    seen = state.exists
    first = None
    for chunk in batches:
        if seen or chunk.empty:
            continue
        candidate = chunk.loc[[chunk["line_no"].idxmin()]]
        if first is None or candidate["line_no"].iloc[0] < first["line_no"].iloc[0]:
            first = candidate
    if seen or first is None:
        return
    state.update((int(first["line_no"].iloc[0]),))
    yield first[LINE_COLUMNS]


def drop_resends(valid: DataFrame) -> DataFrame:
    """Streaming re-send removal keyed by the hash of each line's text.

    Only (line_no, arrived_at, value) pass through the state function; the
    record fields are a function of the text, so they are decoded afterwards
    on the JVM side, once per kept line.
    """
    keyed = valid.select(F.sha2("value", 256).alias("_text_key"), *LINE_COLUMNS)
    firsts = keyed.groupBy("_text_key").applyInPandasWithState(
        _keep_first, REVIEW_FEED_SCHEMA,
        StructType([StructField("first_line_no", REVIEW_FEED_SCHEMA["line_no"].dataType)]),
        "append", GroupStateTimeout.NoTimeout)
    return classify_lines(firsts).select(*RECORD_OUTPUT)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_records(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start writing the valid lines of a stream of feed lines, re-sends dropped."""
    valid = classify_lines(lines).filter(F.col("reason").isNull()).select(*LINE_COLUMNS)
    return (_trigger(drop_resends(valid).writeStream.format("parquet").outputMode("append")
                     .option("checkpointLocation", f"{checkpoint_dir}/records"), available_now)
            .start(f"{output_dir}/records"))


def start_rejects(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start writing the invalid lines of a stream of feed lines with their reasons."""
    invalid = classify_lines(lines).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return (_trigger(invalid.writeStream.format("parquet").outputMode("append")
                     .option("checkpointLocation", f"{checkpoint_dir}/rejects"), available_now)
            .start(f"{output_dir}/rejects"))


def start_ingest(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Start the records and rejects queries over a stream of feed lines."""
    return [start(lines, output_dir, checkpoint_dir, available_now) for start in (start_records, start_rejects)]


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their input."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


REJECT_SCHEMA = StructType([REVIEW_FEED_SCHEMA["line_no"], REVIEW_FEED_SCHEMA["arrived_at"],
                            REVIEW_FEED_SCHEMA["value"], StructField("reason", StringType())])


def _read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A file sink's table; empty when the stream never wrote a batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_records(spark: SparkSession, output_dir: str) -> DataFrame:
    return _read_sink(spark, f"{output_dir}/records", RECORD_SCHEMA)


def read_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    return _read_sink(spark, f"{output_dir}/rejects", REJECT_SCHEMA)
