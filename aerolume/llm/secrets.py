"""Secrets in documents: candidates by pattern, false alarms removed by a random forest.

Patterns alone report every long mixed string.  The forest looks at what a
reader would look at: length, how often letters and digits alternate, whether
the string is made of words, where the document comes from and what stands
next to it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolume.llm.own_ids import spare_name
from aerolume.llm.storage import sent_if_small, stored
from aerolume.llm.text import words

# A credential's name with the sign that gives it a value.
CREDENTIAL = r"(?i:token|secret|passw(?:or)?d|pwd|passphrase|api.?key|access.?key(?:.?id)?|private.?key|secret.?key|credentials?)"
ASSIGNED = rf"""{CREDENTIAL}["']? ?[=:] ?"""
# Private keys from BEGIN to END, or as far as their lines go; signed web tokens; quoted values after '=' or ':';
# shorter values of a credential that are no plain word, or any in the style of NAME=value; unbroken strings of 16 or
# more characters with a digit, a name before '=' excepted.
CANDIDATE = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-{1,4}+[^-]++){0,50}+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----|(?:\s*+[A-Za-z0-9+/=]{40,}+){0,200}+)"
    r"|\beyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++"
    r"""|(?<=[=:] ?["'])[^"'\s]{8,}+(?=["'])"""
    rf"""|(?<=[=:] ?)(?<={ASSIGNED})(?=[A-Za-z_.-]*+[0-9!@#$%^*+/=?~])[^\s"'<>(){{}}\[\],;&|]{{6,}}+"""
    r"""|(?<==)(?<=(?:PASSWORD|PASSWD|PASSPHRASE|SECRET|TOKEN|KEY)=)[^\s"'<>(){}\[\],;&|$]{6,}+"""
    r"|(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_-]*+[0-9]|A[KS]IA[A-Z]{16})[A-Za-z0-9+/_-]{16,}+(?!=[^=\s])={0,2}+"
)
# Private keys and tokens whose beginning tells what they are.
KNOWN_FORMATS = (
    r"^(-----BEGIN |eyJ[\w-]+\.[\w-]+\.|A[KS]IA[A-Z0-9]{16}$|gh[pousr]_\w{30}|github_pat_\w{20}|glpat-[\w-]{20}|xox[abprs]-|"
    r"[sr]k_live_|sk-[\w-]{20}|AIza[\w-]{35}$)"
)
KEYWORDS = r"(?i)(token|secret|passw(or)?d|passwd|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
PLACEHOLDERS = r"(?i)(example|sample|changeme|placeholder|dummy|your[_-]|xxxx|0000000|1234567)"
TRIAL_PATHS = r"(?i)(test|example|sample|mock|fixture|docs?\b)"
CONTEXT = 48
# A letter run counts as a word if the corpus has it this often.
WORD_COUNT = 20
# Labelled findings the forest is fitted on at most, and its size.
TRAINING_FINDINGS = 50_000
TREES, DEPTH, SEED = 20, 5, 7
REPLACEMENT = "<secret>"
FEATURES = ["length", "digits", "changes", "variety", "word_share", "trial_path", "keyword_near", "assigned", "quoted"]


def secret_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, nth, value, before, after, path`` of every candidate in every text."""
    text = F.col("text")
    place = F.col(path).cast("string") if path in documents.columns else F.lit(None).cast("string")
    found = documents.where(text.rlike(CANDIDATE)).select(
        "doc_id", place.alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split(text, CANDIDATE).alias("between"),
    )
    placed = found.select("doc_id", "path", "between", F.posexplode("values").alias("nth", "value"))
    return placed.select(
        "doc_id", "nth", "value",
        F.right(F.get("between", F.col("nth")), F.lit(CONTEXT)).alias("before"),
        F.left(F.get("between", F.col("nth") + 1), F.lit(CONTEXT)).alias("after"), "path",
    )


def _word_share(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """``value, word_share``: the share of a candidate's characters that lie in words of the corpus."""
    runs = candidates.select("value").distinct().select(
        "value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word")
    )
    runs = stored(runs)
    asked = stored(runs.select("word").distinct())
    known = (
        documents.select(F.explode(words(F.lower("text"))).alias("word")).join(sent_if_small(asked), "word", "left_semi")
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= WORD_COUNT)
    )
    return runs.join(known, "word").groupBy("value").agg(
        (F.sum(F.length("word")) / F.length("value")).alias("word_share")
    )


def described(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """The candidates with the forest's features."""
    value = F.col("value")
    size = F.length(value)
    changes = F.regexp_count(value, F.lit(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"))
    shares = _word_share(candidates, documents)
    return candidates.join(shares, "value", "left").select(
        "doc_id", "nth", "value", "before", "after", "path",
        size.cast("double").alias("length"),
        (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digits"),
        (changes / size).alias("changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("variety"),
        F.coalesce("word_share", F.lit(0.0)).alias("word_share"),
        F.coalesce(F.col("path").rlike(TRIAL_PATHS), F.lit(False)).cast("double").alias("trial_path"),
        F.col("before").rlike(KEYWORDS).cast("double").alias("keyword_near"),
        F.col("before").rlike(r"""[=:]\s*["']?$""").cast("double").alias("assigned"),
        F.col("before").rlike(r"""["']$""").cast("double").alias("quoted"),
    )


def certain_label(value: Column, before: Column) -> Column:
    """1 for a known format and for a mixed value assigned to a credential's name, 0 for a placeholder
    or a plain value with neither such a name nor an assignment before it, NULL for all that is not certain."""
    named, given = before.rlike(KEYWORDS), before.rlike(r"""[=:]\s*["']?$""")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    direct = before.rlike(rf"""{ASSIGNED}["']?$""")
    return F.when(value.rlike(PLACEHOLDERS), 0).when(
        value.rlike(KNOWN_FORMATS) | (mixed & (direct | (named & given & (F.length(value) >= 20)))), 1
    ).when(~named & ~given & ~mixed, 0)


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """``doc_id, nth, value, score, is_secret`` for every candidate.

    ``labelled`` gives findings that people have judged as ``value, label`` (1 a
    secret, 0 a false alarm); their word stands for that value.  Known formats
    such as private keys are secrets unless labelled otherwise.  The forest
    judges everything else.  It is fitted on at most ``TRAINING_FINDINGS``
    labelled candidates, those of smallest hash; without ``labelled`` it learns
    from the cases that ``certain_label`` can name, which it may overrule.  If
    the labels are all alike, there is nothing to learn and a candidate is a
    secret if it is assigned to a credential's name.  Texts that are NULL or
    without candidates give no row; repeated rows are each searched, and rows
    without a ``doc_id`` give findings without one.
    """
    documents = documents.select("doc_id", "text", *([path] if path in documents.columns else []))
    found = stored(described(stored(secret_candidates(documents, path)), documents))
    known_format = F.when(F.col("value").rlike(KNOWN_FORMATS) & ~F.col("value").rlike(PLACEHOLDERS), 1)
    if labelled is None:
        found = found.withColumn("settled", known_format).withColumn("label", certain_label(F.col("value"), F.col("before")))
    else:
        given = labelled.groupBy("value").agg(F.max("label").alias("label"))
        found = found.join(given, "value", "left").withColumn("label", F.coalesce("label", known_format)).withColumn("settled", F.col("label"))
    label = F.col("label").cast("double")
    known = found.where("label IS NOT NULL").select(*FEATURES, label.alias("label"), F.xxhash64("value", "doc_id", "nth").alias("h"))
    sample = stored(known.orderBy("h").limit(TRAINING_FINDINGS))
    if sample.select("label").distinct().count() < 2:
        scored, score = found, F.col("keyword_near") * F.col("assigned")
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(assembler.transform(sample))
        scored, score = forest.transform(assembler.transform(found)), vector_to_array("probability")[1]
    return scored.select("doc_id", "nth", "value", F.coalesce(F.col("settled").cast("double"), score).alias("score")).withColumn(
        "is_secret", F.col("score") >= 0.5
    )


def without_secrets(documents: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """All documents and columns, each secret in ``text`` replaced by ``<secret>``."""
    secrets, values = find_secrets(documents, labelled, path).where("is_secret"), spare_name(documents)
    listed = stored(secrets.groupBy("doc_id").agg(F.collect_set("value").alias(values)))
    longest_first = F.reverse(F.array_sort(F.transform(values, lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    clean = F.aggregate(longest_first, F.col("text"), lambda t, s: F.replace(t, s["v"], F.lit(REPLACEMENT)))
    text = F.when(F.col(values).isNull(), F.col("text")).otherwise(clean)
    joined = documents.join(sent_if_small(listed, 200_000), "doc_id", "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in documents.columns])
