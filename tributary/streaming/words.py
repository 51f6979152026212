"""Running word totals over a text stream, updated with every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.text import word_count
from tributary.streaming.runner import REPLAY_FILES_PER_TRIGGER, run_foreach_batch, table_stream


def running_word_count_stream(texts: DataFrame, tokenizer: str = "nonword", text_col: str = "text") -> DataFrame:
    """Unwindowed totals per word; in ``update`` mode each batch carries the words it changed."""
    return word_count(texts, tokenizer, text_col)


def upsert_log_writer(out_dir: str):
    """A foreachBatch handler appending each batch's updated totals under ``batch_id=<n>``.

    A batch replayed after a restart carries the same id and the same totals,
    so appending it again only repeats identical rows, which
    :func:`latest_totals` collapses; nothing is ever deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current total of every word: the one from the newest batch that updated it."""
    log = spark.read.parquet(out_dir)
    return log.groupBy("word").agg(F.max_by("cnt", F.struct("batch_id", "cnt")).alias("cnt"))


def run_running_word_count(spark: SparkSession, data_dir: str, run_dir: str, table: str = "documents",
                           max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    texts = table_stream(spark, data_dir, table, max_files_per_trigger=max_files_per_trigger).select("text")
    run_foreach_batch(running_word_count_stream(texts), upsert_log_writer(f"{run_dir}/out"),
                      f"{run_dir}/checkpoint", "update")
    return latest_totals(spark, f"{run_dir}/out")
