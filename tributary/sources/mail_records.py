"""Mail archives as delimited records and as raw mbox text.

Record format: the six fields ``message_id, ts, sender, subject, body,
reply_to`` joined by ``#|#``, each record ended by ``##//##``; time is
``yyyy-MM-dd-HH:mm:ss`` in UTC and a missing subject or reply-to is the text
``null``. Bodies keep their line breaks, so records are split on the record
terminator rather than on lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.outcome import keep_rows

FIELD_SEP = "#|#"
RECORD_END = "##//##"
TIME_FORMAT = "yyyy-MM-dd-HH:mm:ss"
MAIL_FIELDS = ["message_id", "ts", "sender", "subject", "body", "reply_to"]


def encode_mail_records(mails: DataFrame) -> DataFrame:
    """``(message_id, record)`` for every mail whose fields hold neither delimiter."""
    text = [F.col("message_id"), F.date_format("ts", TIME_FORMAT), F.col("sender"),
            F.coalesce("subject", F.lit("null")), F.col("body"), F.coalesce("reply_to", F.lit("null"))]
    clean = F.lit(True)
    for c in text:
        clean = clean & ~F.coalesce(c.contains(FIELD_SEP) | c.contains(RECORD_END), F.lit(False))
    body = F.concat_ws(FIELD_SEP, *text)
    return mails.where(clean).select("message_id", F.concat(body, F.lit(RECORD_END)).alias("record"))


def write_mail_records(mails: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the records as text files, each record ended by the record terminator."""
    recs = encode_mail_records(mails).select(
        F.expr(f"substring(record, 1, length(record) - {len(RECORD_END)})").alias("value"))
    recs.write.mode(mode).option("lineSep", RECORD_END).text(path)


def parse_mail_records(records: DataFrame, fields: Sequence[str] | None = None,
                       record_col: str = "record") -> DataFrame:
    """Typed mails from record texts (without terminator), plus ``parsed``.

    ``fields`` picks a subset of the six columns (a field mask); rows that do not
    split into six fields or carry an unreadable time have ``parsed`` false.
    """
    parts = F.split(F.col(record_col), "#\\|#")
    ts = F.to_timestamp(F.try_to_timestamp(F.get(parts, F.lit(1)), F.lit(TIME_FORMAT)))

    def nullable(c):
        return F.when(c != "null", c)

    cols = {"message_id": F.get(parts, F.lit(0)), "ts": ts, "sender": F.get(parts, F.lit(2)),
            "subject": nullable(F.get(parts, F.lit(3))), "body": F.get(parts, F.lit(4)),
            "reply_to": nullable(F.get(parts, F.lit(5)))}
    ok = (F.size(parts) == 6) & ts.isNotNull()
    chosen = list(fields) if fields else MAIL_FIELDS
    return records.select(*[cols[f].alias(f) for f in chosen], ok.alias("parsed"),
                          F.col(record_col).alias("record"))


def read_mail_records(spark: SparkSession, path: str,
                      fields: Sequence[str] | None = None) -> DataFrame:
    """Read record files back into mails; records that fail to parse are dropped.

    Use :func:`read_mail_records_with_errors` to keep them for a quarantine.
    """
    out = read_mail_records_with_errors(spark, path, fields)
    return keep_rows(out, F.col("parsed"), [c for c in out.columns if c not in ("parsed", "record")])


def read_mail_records_with_errors(spark: SparkSession, path: str,
                                  fields: Sequence[str] | None = None) -> DataFrame:
    recs = (spark.read.option("lineSep", RECORD_END).text(path)
            .where(F.col("value") != "").withColumnRenamed("value", "record"))
    return parse_mail_records(recs, fields)


# --- raw mbox archives ---------------------------------------------------------

MAIL_START = "From dev-return"
ENVELOPE_TIME = r"^[A-Z][a-z]{2} ([A-Z][a-z]{2}) +([0-9]{1,2}) ([0-9:]{8}) ([0-9]{4})$"


def read_mbox(spark: SparkSession, path: str, start: str = MAIL_START) -> DataFrame:
    """Complete mails from raw mbox files, cut at every ``start`` so that large files are read in parallel."""
    return parse_mbox_mails(spark.read.option("lineSep", start).text(path).withColumnRenamed("value", "mail"), start)


def split_archives(archives: DataFrame, text_col: str = "text", start: str = MAIL_START) -> DataFrame:
    """``mail``: what follows each ``start`` in the text of every archive."""
    parts = F.split(text_col, start)
    return archives.select(F.explode(F.slice(parts, 2, 2**31 - 1)).alias("mail"))


def parse_mbox_mails(mails: DataFrame, start: str = MAIL_START) -> DataFrame:
    """The six fields of every raw ``mail`` that has an id, time, sender, subject and body.

    The time is the last 24 characters of the first line, in UTC. The body begins with
    the first blank line; a final ``=`` joins a line to the next. Headers are found in
    any case, the last of a kind wins, and continuation lines are ignored. A missing
    ``reply_to`` is null.
    """
    trimmed = F.regexp_replace(F.concat(F.lit(start), "mail"), r"\n+\z", "")
    lines = mails.select(F.split(trimmed, "\n").alias("lines"))
    is_blank = F.transform("lines", lambda line: line.rlike(r"\A[\x00-\x20]*\z"))
    cut = lines.select("lines", F.array_position(is_blank, F.lit(True)).cast("int").alias("blank")).where("blank > 1")
    # Kept within bounds, as Spark may run these before the filter.
    first, last = F.greatest("blank", F.lit(1)), F.greatest(F.col("blank") - 2, F.lit(0))
    staged = cut.select(F.get("lines", F.lit(0)).alias("envelope"), F.slice("lines", F.lit(2), last).alias("headers"),
                        F.slice("lines", first, F.size("lines")).alias("body_lines"))

    def header(name: str):
        prefix = f"{name}: "
        found = F.filter("headers", lambda h: F.lower(F.left(h, F.lit(len(prefix)))) == prefix.lower())
        return F.substring(F.get(found, F.size(found) - 1), len(prefix) + 1, 2**31 - 1)

    time = F.regexp_replace(F.substring("envelope", -24, 24), ENVELOPE_TIME, "$1 $2 $3 $4")
    reply_to = header("In-Reply-To")
    return staged.select(
        header("Message-ID").alias("message_id"), F.try_to_timestamp(time, F.lit("MMM d HH:mm:ss yyyy")).alias("ts"),
        header("From").alias("sender"), header("Subject").alias("subject"),
        F.replace(F.concat(F.array_join("body_lines", "\n"), F.lit("\n")), F.lit("=\n"), F.lit("")).alias("body"),
        F.when(reply_to != "null", reply_to).alias("reply_to")).dropna(subset=["message_id", "ts", "sender", "subject"])
