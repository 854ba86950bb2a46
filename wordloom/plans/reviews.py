"""The review job and its stages as queries over a table folder.

Every function ``name(spark, folder)`` reads the parquet tables of
``folder`` (``submissions``, ``review_lines``, ``sentiment_lexicon``,
``entity_gazetteer``, ``sentiment_labels``) and returns one stage of the
job.  ``run_review_job`` is the production entry point: it reads the files
named by a manifest, quarantines rejects, and writes summaries, HTML
reports and per-file progress.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions import review as RF
from wordloom.functions.scores import year_to_decade
from wordloom.operators import annotate as A
from wordloom.operators import phrases as P
from wordloom.operators import reviews as RV
from wordloom.operators import sentiment_lexicon as SL
from wordloom.operators import sentiment_model as M
from wordloom.operators.collocations import extract_collocations
from wordloom.plans.tables import load_table
from wordloom.session import build_session, new_run_dir, save_intermediate
from wordloom.sources import ngram_io, review_io
from wordloom.sources.text import read_lines_below, read_named_lines

KEY = list(RV.REVIEW_KEY)


def _registered(spark, folder):
    return RV.register_submissions(load_table(spark, folder, "submissions"))


def _files(spark, folder):
    lines = load_table(spark, folder, "review_lines")
    return RV.read_review_files(_registered(spark, folder), lines)


def _reviews(spark, folder):
    return RV.explode_reviews(_files(spark, folder))


def _lexicon(spark, folder):
    return load_table(spark, folder, "sentiment_lexicon")


def _gazetteer(spark, folder):
    return load_table(spark, folder, "entity_gazetteer")


def analyze(reviews: DataFrame, lexicon: DataFrame, gazetteer: DataFrame,
            types=A.DEFAULT_ENTITY_TYPES) -> DataFrame:
    """Sentiment, kept entities, colour and sarcasm verdict of every review
    (columns of ``analyze_reviews``)."""
    return judge(A.score_sentiment(reviews, lexicon), gazetteer, types)


def judge(labelled: DataFrame, gazetteer: DataFrame, types=A.DEFAULT_ENTITY_TYPES) -> DataFrame:
    """What follows for reviews that have their ``sentiment``: kept entities, colour
    and sarcasm verdict."""
    tagged = A.tag_entities(labelled, gazetteer)
    sarcasm = RF.detect_sarcasm(F.col("rating"), F.col("sentiment"))
    return tagged.select(
        *KEY, "review_id", "link", "rating", "sentiment",
        sarcasm.alias("sarcasm"),
        RF.sentiment_color(F.col("sentiment")).alias("color"),
        RF.format_entities(A.keep_entity_types(F.col("entities"), types)).alias("entities"),
        RF.verdict(sarcasm).alias("verdict"))


# --- reading --------------------------------------------------------------

def register_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return _registered(spark, folder).select(
        "client_id", "file_key", "path", "sent_at", "received_at", "terminate")


def read_review_files(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder)


def explode_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _reviews(spark, folder)


def review_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines and reviews, written to a quarantine table and read
    back."""
    path = new_run_dir(spark, "review-rejects")
    RV.review_rejects(_files(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


# --- annotation -----------------------------------------------------------

def first_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return A.first_sentences(_reviews(spark, folder), KEY)


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return A.tokenize_reviews(_reviews(spark, folder), KEY)


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return A.score_sentiment(_reviews(spark, folder), _lexicon(spark, folder)).select(
        *KEY, "score", "sentiment")


def tag_entities(spark: SparkSession, folder: str) -> DataFrame:
    return A.tag_entities(_reviews(spark, folder), _gazetteer(spark, folder)).select(
        *KEY, "entities")


def keep_entity_types(spark: SparkSession, folder: str) -> DataFrame:
    tagged = A.tag_entities(_reviews(spark, folder), _gazetteer(spark, folder))
    return tagged.select(*KEY, A.keep_entity_types(F.col("entities")).alias("entities"))


def detect_sarcasm(spark: SparkSession, folder: str) -> DataFrame:
    scored = A.score_sentiment(_reviews(spark, folder), _lexicon(spark, folder))
    sarcasm = RF.detect_sarcasm(F.col("rating"), F.col("sentiment"))
    return scored.select(*KEY, "rating", "sentiment", sarcasm.alias("sarcasm"),
                         RF.verdict(sarcasm).alias("verdict"))


def sentiment_color(spark: SparkSession, folder: str) -> DataFrame:
    scored = A.score_sentiment(_reviews(spark, folder), _lexicon(spark, folder))
    return scored.select(*KEY, "sentiment", RF.sentiment_color(F.col("sentiment")).alias("color"))


def format_entities(spark: SparkSession, folder: str) -> DataFrame:
    tagged = A.tag_entities(_reviews(spark, folder), _gazetteer(spark, folder))
    return tagged.select(*KEY, RF.format_entities(A.keep_entity_types(F.col("entities")))
                         .alias("entities_text"))


def analyze_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return analyze(_reviews(spark, folder), _lexicon(spark, folder), _gazetteer(spark, folder))


def review_html(spark: SparkSession, folder: str) -> DataFrame:
    rows = analyze_reviews(spark, folder)
    return rows.select(*KEY, RF.review_html(F.col("link"), F.col("color"), F.col("entities"),
                                            F.col("verdict")).alias("html"))


# --- per-file results -------------------------------------------------------

def _analyzed_with_progress(spark, folder):
    """The analysed reviews and the progress of their files, from lines parsed once."""
    judged = save_intermediate(RV.judge_lines(_files(spark, folder)), "judged-reviews")
    analyzed = analyze(RV.valid_reviews(judged), _lexicon(spark, folder), _gazetteer(spark, folder))
    return analyzed, RV.file_progress(_registered(spark, folder), judged, analyzed)


def file_progress(spark: SparkSession, folder: str) -> DataFrame:
    return _analyzed_with_progress(spark, folder)[1]


def write_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_dir(spark, "summaries")
    review_io.write_review_summary(analyze_reviews(spark, folder), path)
    return review_io.read_summary_records(spark, path).select(
        "client_id", "file_key", "seq", *review_io.SUMMARY_FIELDS)


def write_html_reports(spark: SparkSession, folder: str,
                       page_size: int = review_io.DEFAULT_PAGE_SIZE) -> DataFrame:
    path = new_run_dir(spark, "reports")
    # Numbering and paging read the analysed reviews several times.
    analyzed = save_intermediate(analyze_reviews(spark, folder), "analysis")
    pages = review_io.html_pages(analyzed, _registered(spark, folder), page_size)
    review_io.write_html_reports(pages, path)
    return review_io.read_html_reports(spark, path)


def client_reports(analyzed: DataFrame, registered: DataFrame, progress: DataFrame,
                   client_id: str | None = None) -> DataFrame:
    """Complete report of each finished file of one client (all clients
    when ``client_id`` is None): client_id, file_key, html."""
    if client_id is not None:
        registered = registered.filter(F.col("client_id") == client_id)
        analyzed = analyzed.filter(F.col("client_id") == client_id)
    done = progress.filter("done").select("client_id", "file_key")
    pages = review_io.html_pages(analyzed, registered.join(done, ["client_id", "file_key"]),
                                 page_size=None)
    return pages.select("client_id", "file_key", "html").orderBy("client_id", "file_key")


def review_client_reports(spark: SparkSession, folder: str,
                          client_id: str | None = None) -> DataFrame:
    analyzed, progress = _analyzed_with_progress(spark, folder)
    return client_reports(analyzed, _registered(spark, folder), progress, client_id)


def sarcasm_rate_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return (analyze_reviews(spark, folder).groupBy("client_id", "file_key")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(F.col("sarcasm"), 1)).alias("sarcastic"))
            .withColumn("rate", F.col("sarcastic") / F.col("reviews")))


def sentiment_rating_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return (analyze_reviews(spark, folder).groupBy("rating", "sentiment")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(F.col("sarcasm"), 1)).alias("sarcastic")))


def top_entities_per_type(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    tagged = A.tag_entities(_reviews(spark, folder), _gazetteer(spark, folder))
    entries = tagged.select(F.explode(A.keep_entity_types(F.col("entities"))).alias("e"))
    mentions = entries.groupBy(F.col("e.type").alias("type"), F.col("e.word").alias("word")) \
        .agg(F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("type").orderBy(F.desc("mentions"), F.col("word"))
    return (mentions.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("type", "word", "mentions", F.col("rank").cast("int")))


def entity_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity word and type, how many reviews mention it, and how many of
    these have each sentiment."""
    scored = A.score_sentiment(_reviews(spark, folder), _lexicon(spark, folder))
    tagged = A.tag_entities(scored, _gazetteer(spark, folder))
    mentioned = F.array_distinct(F.transform(
        A.keep_entity_types(F.col("entities")), lambda e: F.struct(e["word"].alias("word"), e["type"].alias("type"))))
    return tagged.select("sentiment", F.inline(mentioned)).groupBy("word", "type").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count_if(F.col("sentiment") == s).alias(s.lower().replace(" ", "_"))
          for s in ("Very negative", "Negative", "Neutral", "Positive", "Very positive")])


def rejects_per_reason_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return RV.rejects_per_reason(_registered(spark, folder), RV.review_rejects(_files(spark, folder)))


def product_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and month: reviews, mean stars, sentiment and sarcasm.  A
    review delivered again counts once; reviews without a readable month or
    product form groups of their own."""
    received = _registered(spark, folder).select(*RV.SUBMISSION_KEY, "received_at")
    valid = RV.judged_reviews(_files(spark, folder)).filter(F.col("reason").isNull())
    month = F.nullif(F.regexp_extract("date", r"^[0-9]{4}-(0[1-9]|1[0-2])", 0), F.lit(""))
    scored = A.score_sentiment(valid, _lexicon(spark, folder)).select(
        *KEY, "review_id", "product", month.alias("month"), "rating", "sentiment")
    once = RV.first_arrivals(scored.join(received, list(RV.SUBMISSION_KEY)))
    sentiment = F.col("sentiment")
    return once.groupBy("product", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
        F.count_if(sentiment.isin("Negative", "Very negative")).alias("negative"),
        F.count_if(sentiment == "Neutral").alias("neutral"),
        F.count_if(sentiment.isin("Positive", "Very positive")).alias("positive"),
        F.count_if(RF.detect_sarcasm(F.col("rating"), sentiment)).alias("sarcastic"))


def _received_year():
    """The UTC year, as text, in which a submission was received."""
    return F.date_format(F.to_utc_timestamp("received_at", F.current_timezone()), "yyyy")


def review_ngram_lines(reviews: DataFrame, registered: DataFrame) -> DataFrame:
    """Neighbouring words of the reviews' sentences as n-gram lines: the pair,
    the (UTC) year in which the review was received and the pair's count."""
    words = F.transform(A.sentences(F.col("text")), A.word_tokens)
    pairs = F.flatten(F.transform(words, lambda w: F.when(F.size(w) > 1, F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1),
        lambda first, second: F.concat(first, F.lit(" "), second))).otherwise(F.array().cast("array<string>"))))
    received = registered.select(*RV.SUBMISSION_KEY, _received_year().alias("year"))
    counted = (reviews.join(received, list(RV.SUBMISSION_KEY)).select("year", F.explode(pairs).alias("pair"))
               .groupBy("pair", "year").agg(F.count(F.lit(1)).alias("n")))
    return counted.select(F.concat_ws("\t", "pair", "year", F.col("n").cast("string")).alias("value"))


def extract_collocations_from_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest English word pairs of the reviews.  Their counts are saved
    as n-gram text files, which the collocation job then reads."""
    path = new_run_dir(spark, "review-ngrams")
    review_ngram_lines(_reviews(spark, folder), _registered(spark, folder)).write.text(path)
    return extract_collocations(ngram_io.read_ngram_text(spark, path), load_table(spark, folder, "stop_words"),
                                min_npmi=0.5, min_rel_npmi=0.0001, lang="eng")


def collocations_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each sentence in which a collocation of the reviews stands, for a linguist to judge."""
    decades = _registered(spark, folder).select(*RV.SUBMISSION_KEY, year_to_decade(_received_year()).alias("decade"))
    return P.collocations_in_context(_reviews(spark, folder).join(decades, list(RV.SUBMISSION_KEY)),
                                     extract_collocations_from_reviews(spark, folder))


def extract_phrases_from_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed phrases of the reviews, such as full names, with their frequency."""
    return P.extract_phrases(P.phrase_units(_reviews(spark, folder)))


def complaint_phrases_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """What buyers complain about: terms that set a product's bad reviews apart.  A
    review delivered again counts once."""
    received = _registered(spark, folder).select(*RV.SUBMISSION_KEY, "received_at")
    valid = RV.judged_reviews(_files(spark, folder)).filter(F.col("reason").isNull())
    once = RV.first_arrivals(valid.join(received, list(RV.SUBMISSION_KEY)))
    return P.complaint_phrases(save_intermediate(once.select("product", "rating", "text"), "first-arrivals"))


def gold_labels(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Human labels of valid reviews: trimmed, matched case-insensitively to
    the five labels; ids whose labels disagree are dropped.  Columns:
    review_id, gold."""
    canonical = F.lower(RF.strip_whitespace(F.col("sentiment")))
    label = F.when(F.lit(False), F.lit(None))
    for name in RF.SENTIMENTS:
        label = label.when(canonical == name.lower(), F.lit(name))
    agreed = (labels.select("review_id", label.alias("gold")).filter(F.col("gold").isNotNull())
              .groupBy("review_id").agg(F.min("gold").alias("gold"),
                                        F.countDistinct("gold").alias("_kinds"))
              .filter(F.col("_kinds") == 1).drop("_kinds"))
    valid_ids = reviews.filter(F.col("review_id").isNotNull()).select("review_id").distinct()
    return agreed.join(valid_ids, "review_id")


def confusion_with_labels(reviews: DataFrame, labels: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How many reviews of each human label get each label by the lexicon."""
    gold = gold_labels(labels, reviews)
    scored = A.score_sentiment(reviews.join(gold.select("review_id"), "review_id"), lexicon)
    predicted = scored.groupBy("review_id").agg(F.min("sentiment").alias("predicted"))
    return (gold.join(predicted, "review_id").groupBy("gold", "predicted")
            .agg(F.count(F.lit(1)).alias("reviews")))


def evaluate_sentiment_against_labels(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_with_labels(_reviews(spark, folder), load_table(spark, folder, "sentiment_labels"),
                                 _lexicon(spark, folder))


def learn_sentiment_lexicon(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """A lexicon learnt from the star ratings, saved at ``path`` as a table that every
    use of a lexicon accepts."""
    path = path or new_run_dir(spark, "sentiment-lexicon")
    SL.learn_lexicon(_reviews(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def save_sentiment_model(spark: SparkSession, folder: str, path: str, reviews: DataFrame | None = None) -> None:
    """Learn the sentiment model from the gold reviews that are not held out, and
    save it.  ``reviews`` are the valid reviews of the folder, if the caller has them saved."""
    reviews = save_intermediate(_reviews(spark, folder), "valid-reviews") if reviews is None else reviews
    labels = load_table(spark, folder, "sentiment_labels")
    # Only the texts of labelled reviews are gathered by id.
    labelled = reviews.join(labels.select("review_id").distinct(), "review_id", "left_semi")
    texts = labelled.groupBy("review_id").agg(F.min("text").alias("text"))
    gold = gold_labels(labels, labelled)
    training = gold.filter(~M.is_held_out(F.col("review_id"))).join(texts, "review_id")
    M.save_model(spark, M.train_sentiment(training), path)


def train_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the sentiment model, save it under the shared folder, load it and label
    every valid review."""
    path = new_run_dir(spark, "sentiment-model")
    reviews = save_intermediate(_reviews(spark, folder), "valid-reviews")
    save_sentiment_model(spark, folder, path, reviews)
    labelled = M.predict_sentiment(M.load_model(spark, path), reviews)
    return labelled.select(*KEY, "review_id", "sentiment")


def analyze_with_model(reviews: DataFrame, model: M.SentimentModel, gazetteer: DataFrame) -> DataFrame:
    """``analyze`` with the labels of a trained model instead of a lexicon's."""
    return judge(M.predict_sentiment(model, reviews), gazetteer)


def analyze_reviews_with_saved_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The review job with a saved sentiment model, which is loaded once and not
    trained again; without ``model_path`` one is trained and saved beforehand.  Writes a
    summary per client and file."""
    reviews = _reviews(spark, folder)
    if model_path is None:
        model_path = new_run_dir(spark, "sentiment-model")
        reviews = save_intermediate(reviews, "valid-reviews")
        save_sentiment_model(spark, folder, model_path, reviews)
    found = save_intermediate(analyze_with_model(
        reviews, M.load_model(spark, model_path), _gazetteer(spark, folder)), "analysis")
    review_io.write_review_summary(found, new_run_dir(spark, "summaries"))
    return found


def held_out_accuracy(spark: SparkSession, folder: str, predictions: DataFrame) -> float:
    """Share of held-out gold reviews whose predicted label equals gold."""
    reviews = _reviews(spark, folder)
    gold = gold_labels(load_table(spark, folder, "sentiment_labels"), reviews)
    held = gold.filter(M.is_held_out(F.col("review_id")))
    per_id = predictions.groupBy("review_id").agg(F.min("sentiment").alias("predicted"))
    row = (held.join(per_id, "review_id")
           .agg(F.avg((F.col("gold") == F.col("predicted")).cast("double")).alias("acc"))
           .collect()[0])
    return float(row["acc"] or 0.0)


# --- production entry point ---------------------------------------------------

def run_review_job(spark: SparkSession, manifest_path: str, lexicon_path: str | None,
                   gazetteer_path: str, output_root: str,
                   page_size: int = review_io.DEFAULT_PAGE_SIZE, model_path: str | None = None,
                   files_root: str | None = None) -> None:
    """Analyse every review of the files named by a manifest.

    ``manifest_path`` is a parquet table (client_id, file_key, path, ...);
    the files are JSON Lines.  With ``files_root``, paths are taken within that
    folder, and Spark finds any number of files there; without, each path is looked
    up by itself.  Writes under ``output_root``: ``rejects``
    (quarantine), ``analysis`` (the analysed reviews), ``summaries`` (CSV
    per client and file), ``reports`` (HTML pages per client and file) and
    ``progress`` (per-file counts).  Sentiment comes from the lexicon, or from
    a saved model if ``model_path`` names one.  Any failure raises.
    """
    registered = RV.register_submissions(spark.read.parquet(manifest_path))
    if files_root:
        lines = read_lines_below(spark, files_root, registered.select("path"))
    else:
        paths = [r["path"] for r in registered.select("path").distinct().collect()]
        lines = read_named_lines(spark, {p: p for p in paths})
    judged = save_intermediate(RV.judge_lines(RV.read_review_files(registered, lines)), "judged-reviews")
    RV.rejected(judged).write.parquet(f"{output_root}/rejects")
    reviews, gazetteer = RV.valid_reviews(judged), spark.read.parquet(gazetteer_path)
    analyzed = (analyze_with_model(reviews, M.load_model(spark, model_path), gazetteer) if model_path
                else analyze(reviews, spark.read.parquet(lexicon_path), gazetteer))
    analyzed.write.parquet(f"{output_root}/analysis")
    saved = spark.read.parquet(f"{output_root}/analysis")
    review_io.write_review_summary(saved, f"{output_root}/summaries")
    review_io.write_html_reports(review_io.html_pages(saved, registered, page_size),
                                 f"{output_root}/reports")
    RV.file_progress(registered, judged, saved).write.parquet(f"{output_root}/progress")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="python -m wordloom.plans.reviews",
        description="Label review sentiment, entities and sarcasm; write summaries and reports.")
    parser.add_argument("--manifest", required=True, help="parquet table of submissions")
    sentiment = parser.add_mutually_exclusive_group(required=True)
    sentiment.add_argument("--lexicon", help="parquet table (word, weight)")
    sentiment.add_argument("--sentiment-model", help="model saved by operators.sentiment_model")
    parser.add_argument("--files-root", help="folder that the manifest's paths are in")
    parser.add_argument("--gazetteer", required=True, help="parquet table (phrase, entity_type)")
    parser.add_argument("--output", required=True, help="folder for all outputs")
    parser.add_argument("--page-size", type=int, default=review_io.DEFAULT_PAGE_SIZE)
    args = parser.parse_args(argv)
    spark = build_session("wordloom-reviews")
    run_review_job(spark, args.manifest, args.lexicon, args.gazetteer, args.output,
                   args.page_size, args.sentiment_model, args.files_root)
    return 0


if __name__ == "__main__":
    sys.exit(main())
