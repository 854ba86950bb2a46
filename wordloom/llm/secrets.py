"""Find credentials in texts and tell them from look-alikes.

Candidates are, whatever their length and characters, the value after a
credential word and ``=`` or ``:`` and the password of a URL, and elsewhere every
run of at least 16 letters, digits and ``+/_-`` that has a digit.  Most are not
secret: hashes, numbers, identifiers, variables, placeholders.  A random forest
trained on labelled findings decides, from the candidate's length, changes
between kinds of characters and coverage by dictionary words, from the words
next to it and from the path that it was found in.

Texts are cut behind each candidate, so joining the pieces gives the text back,
with secrets replaced if wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASSWORD_WORDS = r"passw|pass.?phrase|pass.?code|pass(?![a-z])|pwd|mot de passe|contrase|kennwort"
SECRET_WORDS = (PASSWORD_WORDS + r"|token(?!s|i[sz])|secret(?!ar|ion)|credential|auth(?!or(?!i[sz])|entic(?!at))|bearer"
                r"|private.?key|api.?key|access.?key|signature")

_PART = "[A-Za-z0-9+/_-]"
_RUN = f"(?<!{_PART})(?={_PART}*[0-9]){_PART}{{16,}}"
# The name may go on after its credential word ("secret access key"), and a scheme may stand before the value.
_NAME = rf"""(?i:{SECRET_WORDS})[\w.-]{{0,80}}(?:[ ][\w.-]{{1,30}})?(?:[ ][\w.-]{{1,30}})?["'`\]]{{0,2}}\s{{0,9}}"""
_ASSIGNED = r"[=:][=>]?\s{0,9}"
_SCHEME = r"(?:(?i:bearer|basic|token)\s{1,3})?"
_BEHIND_NAME = rf"""(?<=[=:>\s"'`])(?<={_ASSIGNED}["'`]?{_SCHEME})(?<={_NAME}{_ASSIGNED}["'`]?{_SCHEME})"""
# Addresses and nested settings are no values; what they hold is found by itself, as is the next line of an empty setting.
_NO_VALUE = r"""(?![=>\s"'`]|\w+://|[\[{(]+["'\s]|(?i:bearer|basic|token)\s+\S|(?<=\n\s{0,9})[\w.-]+["']?\s*[=:])"""
_QUOTED = "|".join(rf"(?<={q})(?:\S+?(?<!\\)(?={q})|(?![^{q}\r\n]*?{_RUN})[^=:\r\n]+?(?<!\\)(?={q}))" for q in "\"'`")
_UNQUOTED = r"""\S+?(?=[&;,][\w.-]+=|[.,;)\]}>"'`]*(?:\s|\z))"""
# A password ends before quotes, angle brackets and the next address; otherwise long lists of addresses take very long.
_IN_URL = r"(?<=:)(?<=://[^\s/?#@:]{0,200}:)(?!\d{1,5}[/?#])(?:(?!://)[^\s\"'`<>])+?(?=@[^\s@/]*+(?!@))"
CANDIDATE = f"{_BEHIND_NAME}{_NO_VALUE}(?:{_QUOTED}|{_UNQUOTED})|{_IN_URL}|{_RUN}"
PIECE = rf"\G(?s:.*?)({CANDIDATE})|\G(?s:.+)"
NEIGHBOURS = 60

HARMLESS_WORDS = "commit|sha|md5|hash|digest|checksum|uuid|guid|revision|version|order|card|phone|isbn|invoice|tracking"
SAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/|readme"


def dictionary_words() -> list[str]:
    """Common English, French, German and Spanish words of Spark's own lists,
    usual placeholders and usual values of settings."""
    words = {w for lang in ("english", "french", "german", "spanish") for w in StopWordsRemover.loadDefaultStopWords(lang)
             if len(w) > 3 and w.isascii() and w.isalpha()}
    return sorted(words | {"example", "test", "sample", "dummy", "changeme", "xxxx", "your", "value", "file", "local",
                           "true", "false", "null", "none", "string", "required", "optional", "enabled", "disabled",
                           "invalid", "missing", "expired", "password", "secret", "token", "redacted", "hidden", "default"})


def add_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add the model's features to (candidate, before, after, path) rows."""
    text, size = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    covered = size - F.length(F.regexp_replace(text, "(?i)" + "|".join(sorted(dictionary, key=len, reverse=True)), ""))
    flag = lambda column, pattern: F.coalesce(column, F.lit("")).rlike(pattern).cast("double")
    features = {
        "length": size.cast("double"),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "small": share("[a-z]"), "signs": share("[+/_-]"),
        "others": share("[^A-Za-z0-9+/_-]"), "spaces": share(r"\s"),
        "changes": share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "repeats": share(r"(.)(?=\1\1)"),
        "hexadecimal": flag(text, "^[0-9a-f]+$"), "covered": covered / size,
        "secret_word": flag(F.col("before"), f"(?i)({SECRET_WORDS})[^.!?\\n]*$"),
        "password_word": flag(F.col("before"), f"(?i)({PASSWORD_WORDS})[^.!?\\n]*$"),
        "in_url": flag(F.col("before"), r"://[^\s/?#@:]*:$"),
        "variable": flag(text, r"^[$%<{]+\(?\w|^\w+(\.\w+)+$|\w[(\[].*[)\]]?$"),
        "prose": flag(F.col("after"), r"^,?[ ]+[^\W\d]"),
        "harmless_word": flag(F.col("before"), f"(?i)({HARMLESS_WORDS})[^.!?\\n]*$"),
        "assigned": flag(F.col("before"), r"""[=:]\s*["'`]?$"""), "quoted": flag(F.col("after"), r"""^["'`]"""),
        "sample_path": flag(F.col("path"), f"(?i){SAMPLE_PATHS}"),
    }
    return findings.withColumn("_features", F.struct(*[v.alias(k) for k, v in features.items()])).select(
        *findings.columns, *[F.col("_features")[k].alias(f"_{k}") for k in features])


def train(labelled: DataFrame, dictionary: Sequence[str], trees: int = 40, depth: int = 8) -> PipelineModel:
    """A random forest from labelled findings: (candidate, before, after, path)
    and ``secret``, 1 for real ones."""
    rows = add_features(labelled, dictionary)
    names = [c for c in rows.columns if c not in labelled.columns]
    return Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="_vector"),
        RandomForestClassifier(featuresCol="_vector", labelCol="secret", numTrees=trees, maxDepth=depth, seed=1,
                               probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction"),
    ]).fit(rows)


def starter_findings(spark: SparkSession, count: int = 12000) -> DataFrame:
    """Labelled findings to start with, made up by rule, for users who have
    none of their own yet: random strings in the places where credentials and
    their look-alikes usually stand."""
    pick = lambda *options: F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(len(options))), F.lit(
        len(options))) + 1).cast("int"))
    hexadecimal = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.translate(F.base64(F.unhex(hexadecimal)), "=", "")
    cut = lambda text, low, high: F.substring(text, F.lit(1), (low + F.pmod(F.xxhash64("id"), F.lit(high - low + 1))).cast("int"))
    digits = F.regexp_replace(F.concat(hexadecimal, F.sha2(mixed, 256)), "[a-f]", "")
    uuid = F.regexp_replace(F.substring(hexadecimal, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    named = F.concat(pick("password", "secret", "token", "api_key", "access_key", "auth_token", "client_secret", "Authorization"),
                     pick(" = \"", "=", ": \"", ": ", " = '", "\": \""))
    plain = pick("the ", "see ", "is ", "and ", "number ", "of the ", "\n", "in ")
    harmless = pick("commit ", "sha1: ", "sha256=", "checksum = \"", "uuid: ", "revision ", "md5 \"", "hash: ")
    word = lambda *more: pick("dragon", "monkey", "sunshine", "hunter", "letmein", "correct", "horse", "battery", "staple", "velvet",
                              "copper", "Winter", "Falcon", "purple", "trouble", "qwerty", *more)
    phrase = lambda sign: F.concat_ws(sign, word(), word("river"), word("river", "stone"), word("river", "stone", "cloud"))
    short = F.concat(word("admin"), cut(digits, 1, 4), pick("!", "&3", "#", "$x", "", "*", "?"))
    odd = F.concat(cut(mixed, 1, 9), pick("&", "!", "#", "$", "^", "~", "%", ".", "@"), F.substring(mixed, 12, 3))
    signed = F.concat(F.substring(word("my"), 1, 3), pick("@", "!", "$"), F.substring(word("my", "own"), 2, 4))
    password = pick("password", "DB_PASS", "pwd", "passphrase", "user_password", "Passwort")
    quoted = F.concat(password, pick(" = \"", ": \"", "='", "\": \"", " => '"))
    bare = F.concat(password, pick("=", ": ", " = ", ":"))
    address = F.concat(pick("postgres", "https", "amqp", "redis", "mongodb+srv"), F.lit("://"), pick("admin:", "root:", "app:", ":"))
    setting = F.concat(pick("password", "token", "secret", "auth", "credentials", "api_key", "signature"),
                       pick("", "_type", "_count", "_field"), pick(": ", " = ", "=", ": \"", "='"))
    usual = pick("true", "false", "null", "None", "string", "required", "optional", "enabled", "disabled", "password", "missing",
                 "your_password", "changeme", "********", "xxxxxxxx", "[redacted]", "expired", "...", "str", "int")
    variable = pick("$PASSWORD", "${DB_PASS}", "{{token}}", "<password>", "os.environ['TOKEN']", "getpass.getpass()", "self.token",
                    "request.headers.auth", "%s", "config.get(\"secret\")", "${API_KEY", "{password}", "$(cat", "settings.API_KEY",
                    "os.environ[\"PASSWORD")
    unset = pick("$PASSWORD", "${DB_PASS}", "{password}", "<password>", "%s", "********", "$1")
    speech = pick("The", "it", "we", "never", "this", "a", "you", "Always", "keep", "please", "nobody", "der", "les", "para", "he",
                  "people", "something", "everyone", "love", "patience", "work")
    ends, goes_on = pick("\n", "", ".\n"), pick(" people", ", and", " said that", " is what")
    kinds = [  # candidate, text before it, whether it is secret, and text after it if that matters
        (cut(hexadecimal, 16, 64), named, 1), (cut(mixed, 20, 43), named, 1), (cut(hexadecimal, 40, 40), named, 1),
        (F.concat(F.lit("AKIA"), F.upper(cut(mixed, 16, 16))), pick("", "key ", "aws "), 1),
        (F.concat(pick("ghp_", "sk-", "xoxb-", "glpat-"), cut(mixed, 24, 40)), pick("", "use ", "key: "), 1),
        (cut(hexadecimal, 40, 64), harmless, 0), (uuid, F.concat(harmless, plain), 0), (uuid, plain, 0),
        (cut(digits, 16, 24), plain, 0), (cut(digits, 16, 20), pick("card ", "order: ", "phone=", "tracking "), 0),
        (F.concat(pick("version-", "chapter_", "image/file_", "some-local/value-"), pick("there-where-", "your_own_", "about/"),
                  cut(digits, 1, 4)), plain, 0),
        (F.concat(pick("example_", "your-", "test_", "changeme"), pick("value_", "sample-", "example"), cut(digits, 4, 8)), named, 0),
        (F.concat(F.repeat(pick("x", "0", "ab"), 12), cut(digits, 1, 2), F.lit("00000000")), named, 0),
        (short, quoted, 1), (short, bare, 1), (odd, quoted, 1), (odd, named, 1), (phrase("-"), named, 1), (phrase(" "), quoted, 1),
        (phrase(""), named, 1), (word(), quoted, 1), (word(), bare, 1, ends), (cut(digits, 4, 10), F.concat(password, F.lit(": ")), 1),
        (short, address, 1), (odd, address, 1), (cut(mixed, 5, 30), address, 1), (word(), address, 1),
        (signed, address, 1), (signed, named, 1),
        (usual, setting, 0), (usual, bare, 0), (variable, setting, 0), (variable, bare, 0), (unset, address, 0),
        (cut(digits, 1, 5), F.concat(pick("token", "auth", "signature"), pick("_count", "_limit", "", " size"), pick(": ", "=")), 0),
        (speech, F.concat(pick("the secret", "Password", "a token", "her signature"), F.lit(": ")), 0, goes_on),
    ]
    after = lambda before: F.when(before.rlike("[\"']$"), "\"").when(before.rlike("://"), "@db.local/main").otherwise(
        pick("\n", "", " ", " and then", ", "))
    kind = F.array(*[F.struct(c.alias("candidate"), b.alias("before"), F.lit(s).alias("secret"), (a[0] if a else after(b)).alias("after"))
                     for c, b, s, *a in kinds])
    return (spark.range(count).select("id", F.element_at(kind, (F.col("id") % len(kinds) + 1).cast("int")).alias("made"))
            .select("made.*",
                    pick("src/main", "", "config/app", "web").alias("path")))


def pieces(text: Column) -> Column:
    """A text cut behind each candidate: (``plain``, ``candidate``) pairs, the
    candidate of the last one empty where the text goes on behind it."""
    text = F.coalesce(text, F.lit(""))
    return F.zip_with(
        F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), F.regexp_extract_all(text, F.lit(PIECE), F.lit(1)),
        lambda piece, found: F.struct(F.left(piece, F.length(piece) - F.length(found)).alias("plain"), found.alias("candidate")))


def find_secrets(documents: DataFrame, model: PipelineModel, dictionary: Sequence[str], id_col: str = "doc_id",
                 text_col: str = "text", path_col: str | None = None, threshold: float = 0.5) -> DataFrame:
    """One row per candidate: the id, ``text_hash``, ``piece`` (its number in
    ``pieces``), ``candidate``, its ``score`` and whether it is ``secret``.

    Null and empty texts have no candidates; repeated rows repeat theirs."""
    part = lambda i, name: F.coalesce(F.get("_pieces", i)[name], F.lit(""))
    found = F.filter(F.transform("_pieces", lambda piece, i: F.struct(
        i.alias("piece"), piece["candidate"].alias("candidate"),
        F.substring(F.concat(part(i - 1, "candidate"), piece["plain"]), -NEIGHBOURS, NEIGHBOURS).alias("before"),
        F.substring(F.concat(part(i + 1, "plain"), part(i + 1, "candidate")), 1, NEIGHBOURS).alias("after"))),
        lambda x: x["candidate"] != "")
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    candidates = (documents.filter(F.col(text_col).rlike(CANDIDATE))
                  .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), path.alias("path"),
                          pieces(F.col(text_col)).alias("_pieces"))
                  .select("id", "text_hash", "path", F.explode(found).alias("_found"))
                  .select("id", "text_hash", "path", "_found.*"))
    score = vector_to_array("_probability")[1]
    return (model.transform(add_features(candidates, dictionary)).withColumn("score", score)
            .select(F.col("id").alias(id_col), "text_hash", "piece", "candidate", "score",
                    (F.col("score") >= threshold).alias("secret")))


def redact(documents: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           mark: str = "[secret]") -> DataFrame:
    """The documents with every secret among ``findings`` replaced by ``mark``;
    all other text stays as it is."""
    places = (findings.filter("secret").groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"))
              .agg(F.collect_set("piece").alias("_places")))
    cleaned = F.array_join(F.transform(pieces(F.col(text_col)), lambda piece, i: F.concat(
        piece["plain"], F.when(F.array_contains("_places", i), F.lit(mark)).otherwise(piece["candidate"]))), "")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    return (documents.join(places, same, "left")
            .withColumn(text_col, F.when(F.col("_places").isNotNull(), cleaned).otherwise(F.col(text_col)))
            .select(*documents.columns))
