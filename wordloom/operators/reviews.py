"""Submitted review files: registration, parsing, rejects and progress.

A submission (client_id, file_key, path) names a JSON Lines file; every
line holds a ``reviews`` array.  Lines are parsed once into Spark's VARIANT
type, which keeps JSON types, so a rating given as the string "5" or as
4.7 is told apart from a missing or non-numeric one.  Each review is judged on
its own, and one that VARIANT refuses (it names a field twice, say) doesn't lose
the rest of its line: the reviews of such a line are parsed one by one.
All of this is row-wise work inside the scan's tasks; the only join
(manifest to file lines) broadcasts the manifest after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.joins import checked_broadcast
from wordloom.operators.partitioning import spread_input

SUBMISSION_KEY = ("client_id", "file_key")
LINE_KEY = ("client_id", "file_key", "line_no")
REVIEW_KEY = ("client_id", "file_key", "line_no", "pos")

LINE_REJECT_REASONS = ("not_json", "no_reviews")
REVIEW_REJECT_REASONS = ("bad_link", "bad_rating", "bad_text")

_BRACES = r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def register_submissions(submissions: DataFrame) -> DataFrame:
    """One row per (client_id, file_key); repeated deliveries of the same
    message collapse into one.  The same path under two file keys stays two
    files."""
    return submissions.dropDuplicates(list(SUBMISSION_KEY))


def read_review_files(registered: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line of each registered file: (client_id, file_key, path,
    line_no, line).  ``lines`` holds (path, line_no, line) for the files;
    paths match exactly, and a path registered twice is read for each."""
    return assign_lines(registered, spread_input(lines.select("path", "line_no", "line")))


def assign_lines(registered: DataFrame, lines: DataFrame) -> DataFrame:
    """``read_review_files`` for lines that are spread over the tasks already."""
    manifest = checked_broadcast(registered.select(*SUBMISSION_KEY, "path"))
    return lines.join(manifest, "path").select(*SUBMISSION_KEY, "path", "line_no", "line")


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string_field(v: Column, name: str) -> Column:
    """A field of a variant object if it is a JSON string, else NULL."""
    return F.when(_variant_type(F.try_variant_get(v, f"$.{name}", "variant")) == "STRING",
                  F.try_variant_get(v, f"$.{name}", "string"))


def parse_lines(files: DataFrame) -> DataFrame:
    """Add ``_reviews`` (the array of review variants, NULL for a bad line),
    ``product`` (the line's title, if it is a string) and ``line_reason`` (NULL,
    not_json or no_reviews).

    A line is read as an array of one value, as the parser would otherwise not
    notice what follows the object."""
    as_array = F.when(F.col("line").rlike(_BRACES), F.concat(F.lit("["), "line", F.lit("]")))
    pieces = F.when(F.col("_v").isNull() & as_array.isNotNull(), F.from_json(
        as_array, "array<struct<title:string,reviews:array<string>>>", _STRICT))
    one = F.col("_v").isNotNull() & F.try_variant_get("_v", "$[1]", "variant").isNull()
    one_in_pieces = F.coalesce(F.size("_pieces") == 1, F.lit(False)) & F.get("_pieces", 0).isNotNull()
    whole = F.try_variant_get("_v", "$[0]", "variant")
    return (files.withColumn("_v", F.try_parse_json(as_array)).withColumn("_pieces", pieces)
            .withColumn("_reviews", F.when(one, F.try_variant_get(whole, "$.reviews", "array<variant>")).when(
                one_in_pieces, F.transform(F.get("_pieces", 0)["reviews"], F.try_parse_json)))
            .withColumn("product", F.when(one, _string_field(whole, "title"))
                        .when(one_in_pieces, F.get("_pieces", 0)["title"]))
            .withColumn("line_reason", F.when(~one & ~one_in_pieces, F.lit("not_json"))
                        .when(F.col("_reviews").isNull(), F.lit("no_reviews")))
            .drop("_v", "_pieces"))


def _rating(e: Column) -> Column:
    value = F.try_variant_get(e, "$.rating", "variant")
    kind = _variant_type(value)
    as_number = F.try_variant_get(e, "$.rating", "double")
    as_text = F.try_variant_get(e, "$.rating", "string")
    numeric = (kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"))
    number = (F.when(numeric, as_number)
              .when((kind == "STRING") & as_text.rlike(_DECIMAL_TEXT), as_text.try_cast("double")))
    return number.try_cast("int")


def review_fields(e: Column) -> dict[str, Column]:
    """Typed fields of one review variant and its first failed check."""
    link_ok = _variant_type(F.try_variant_get(e, "$.link", "variant")) == "STRING"
    text_ok = _variant_type(F.try_variant_get(e, "$.text", "variant")) == "STRING"
    text = F.try_variant_get(e, "$.text", "string")
    rating = _rating(e)
    reason = (F.when(~F.coalesce(link_ok, F.lit(False)), F.lit("bad_link"))
              .when(rating.isNull(), F.lit("bad_rating"))
              .when(~(F.coalesce(text_ok, F.lit(False)) & text.rlike(r"\S")), F.lit("bad_text")))
    return {
        "review_id": _string_field(e, "id"),
        "link": F.try_variant_get(e, "$.link", "string"),
        "rating": rating,
        "text": text,
        "date": _string_field(e, "date"),
        "reason": reason,
    }


REVIEW_COLUMNS = (*REVIEW_KEY, "review_id", "link", "rating", "text")


def judge_lines(files: DataFrame) -> DataFrame:
    """One row per element of every ``reviews`` array with its typed fields and
    ``reason`` (NULL when the review is valid), and one row with a NULL ``pos`` per line that
    is broken (``reason`` says how) or holds no elements.

    Valid reviews, rejects and progress all follow from these rows, so a job that
    needs several of them saves the rows and parses its lines once."""
    elements = parse_lines(files).select(*LINE_KEY, "product", "line_reason",
                                         F.posexplode_outer("_reviews").alias("pos", "_e"))
    fields = review_fields(F.col("_e"))
    fields["reason"] = F.when(F.col("pos").isNull(), F.col("line_reason")).otherwise(fields["reason"])
    return elements.select(*LINE_KEY, F.col("pos").cast("int"), "product",
                           *[c.alias(n) for n, c in fields.items()])


def judged_reviews(files: DataFrame) -> DataFrame:
    """The rows of ``judge_lines`` that are reviews."""
    return judge_lines(files).filter(F.col("pos").isNotNull())


def valid_reviews(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("pos").isNotNull() & F.col("reason").isNull()).select(*REVIEW_COLUMNS)


def rejected(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select(*REVIEW_KEY, "reason")


def explode_reviews(files: DataFrame) -> DataFrame:
    """One row per valid review: (client_id, file_key, line_no, pos,
    review_id, link, rating, text)."""
    return valid_reviews(judge_lines(files))


def review_rejects(files: DataFrame) -> DataFrame:
    """Broken lines (pos NULL) and invalid reviews, with the reason."""
    return rejected(judge_lines(files))


def rejects_per_reason(registered: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per file and reason, how many of its lines or reviews were rejected."""
    counts = rejects.groupBy(*SUBMISSION_KEY, "reason").agg(F.count(F.lit(1)).alias("rejects"))
    return (counts.join(registered.select(*SUBMISSION_KEY, "path"), list(SUBMISSION_KEY))
            .select(*SUBMISSION_KEY, "path", "reason", "rejects"))


def first_arrivals(reviews: DataFrame) -> DataFrame:
    """Each review id once, as it arrived first: by ``received_at``, then by the
    review's key.  Reviews without an id are all kept."""
    arrival = Window.partitionBy("review_id").orderBy("received_at", *REVIEW_KEY)
    first = (reviews.filter(F.col("review_id").isNotNull()).withColumn("_nth", F.row_number().over(arrival))
             .filter("_nth = 1").drop("_nth"))
    return first.unionByName(reviews.filter(F.col("review_id").isNull()))


def file_progress(registered: DataFrame, judged: DataFrame, analyzed: DataFrame) -> DataFrame:
    """Per registered file: lines, bad lines, reviews (array elements),
    rejected reviews, expected (valid) reviews, analysed reviews and whether
    the file is done.  ``judged`` holds the rows of ``judge_lines``.  Counts are combined
    per task before the shuffle."""
    review = F.col("pos").isNotNull()
    per_file = judged.groupBy(*SUBMISSION_KEY).agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("lines"),
        F.count_if(~review & F.col("reason").isNotNull()).alias("bad_lines"),
        F.count_if(review).alias("reviews"), F.count_if(review & F.col("reason").isNull()).alias("_valid"))
    done = analyzed.groupBy(*SUBMISSION_KEY).agg(F.count(F.lit(1)).alias("analyzed"))
    zero = F.lit(0).cast("long")
    return (registered.select(*SUBMISSION_KEY, "path")
            .join(per_file, list(SUBMISSION_KEY), "left")
            .join(done, list(SUBMISSION_KEY), "left")
            .select(*SUBMISSION_KEY, "path",
                    F.coalesce("lines", zero).alias("lines"),
                    F.coalesce("bad_lines", zero).alias("bad_lines"),
                    F.coalesce("reviews", zero).alias("reviews"),
                    (F.coalesce("reviews", zero) - F.coalesce("_valid", zero)).alias("rejected"),
                    F.coalesce("_valid", zero).alias("expected"),
                    F.coalesce("analyzed", zero).alias("analyzed"))
            .withColumn("done", F.col("analyzed") == F.col("expected")))
