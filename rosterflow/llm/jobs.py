"""End-to-end jobs that run on a corpus directory."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import (
    conversation_repair,
    credentials,
    curriculum,
    decontamination,
    quality,
    sharding,
)
from rosterflow.llm.collocations import CollocationConfig, mine_collocations
from rosterflow.llm.columns import utf8
from rosterflow.llm.corpus import read_table
from rosterflow.llm.feistel import Feistel
from rosterflow.llm.fingerprints import fingerprint_documents
from rosterflow.llm.likelihood_ratio import (
    LikelihoodRatio,
    select_trusted_texts,
    fit_likelihood_ratio,
)
from rosterflow.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from rosterflow.llm.pseudonyms import pseudonymise
from rosterflow.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    filter_by_quality_rules,
)
from rosterflow.llm.repeats import WindowConfig, remove_repeated_passages
from rosterflow.llm.style_tree import extract_main_text
from rosterflow.sources.output import Output

QUALITY_THRESHOLD = 0.3
SHARDS = 40

# Sources get overall weights of 5, 2 and 1, assigned round-robin. High-weight sources decay over the training run,
# and low-weight sources ramp up late.
RECIPE = curriculum.CurriculumConfig(
    curriculum.round_robin_schedules((6, 5, 4), (1, 3, 1), (0, 0.5, 3))
)

# Spark config entry for the pseudonymisation key. Spark redacts entries with "secret" in their name from its logs.
PSEUDONYM_SECRET = "spark.rosterflow.pseudonymSecret"
_TRIAL_KEY = "a key that anybody can read here"


def near_duplicates(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(similarity)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate, adverts and comments."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words the curriculum takes from each document, and at which point in training."""
    return curriculum.plan_curriculum(
        read_table(spark, data_dir, "documents"), RECIPE, carry=["doc_id"]
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Build a manifest of byte-balanced shards, with each document's shard, slot, size and checksum."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(utf8()).alias("text_crc32")
    )
    manifest = sharding.assign_shards(docs, shards, carry=["doc_id", "text_crc32"])
    # Adding a byte-balanced shard moves every shard boundary, so grown_shard cannot be preassigned and is always null.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    model = quality.train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scores = quality.score_quality(docs, model, threshold)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = 35
) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), WindowConfig(window_words)
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document using the base patterns and the formats learned from them."""
    docs = read_table(spark, data_dir, "documents")
    scanned = credentials.scan_secrets(docs, credentials.learn_formats(docs))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_findings(*credentials.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the personal data in each document using the key in ``spark.rosterflow.pseudonymSecret``."""
    if not (key := spark.conf.get(PSEUDONYM_SECRET, None)):
        warnings.warn(
            f"{PSEUDONYM_SECRET} is not set, so anybody can undo these pseudonyms",
            stacklevel=2,
        )
    rewritten = pseudonymise(
        read_table(spark, data_dir, "documents"), Feistel((key or _TRIAL_KEY).encode())
    )
    return rewritten.select(
        "doc_id", "text", F.size("spans").cast("bigint").alias("n_replaced"), "spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that fingerprint agreement reflects the similarity of word counts."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's structural errors and the minimum-cost edits that repair them."""
    segments = conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )
    return conversation_repair.repair_report(segments)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired conversations: an optional system turn, then alternating user and assistant turns."""
    segments = conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )
    return conversation_repair.repaired_turns(segments)


def phrase_collocations(
    spark: SparkSession, data_dir: str, top: int = CollocationConfig.top
) -> DataFrame:
    """Return the highest-scoring bigram and trigram collocations for each language."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"), CollocationConfig(top)
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    margin: float = QualityRules.margin,
    model_dir: str | None = None,
) -> DataFrame:
    """Check each document against the count-based rules and a likelihood-ratio model of documents labelled as good.

    The first run with a ``model_dir`` saves the fitted model there. Later runs load it and do not need labels.
    """
    model = _load_or_fit_likelihood_ratio(spark, data_dir, model_dir)
    return apply_quality_rules(
        read_table(spark, data_dir, "documents"), model, QualityRules(margin=margin)
    )


def passing_documents(
    spark: SparkSession,
    data_dir: str,
    margin: float = QualityRules.margin,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the documents that pass ``quality_verdicts``, with all their columns."""
    model = _load_or_fit_likelihood_ratio(spark, data_dir, model_dir)
    return filter_by_quality_rules(
        read_table(spark, data_dir, "documents"), model, QualityRules(margin=margin)
    )


def _load_or_fit_likelihood_ratio(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> LikelihoodRatio:
    def fit_model() -> LikelihoodRatio:
        docs = read_table(spark, data_dir, "documents")
        return fit_likelihood_ratio(
            select_trusted_texts(docs, read_table(spark, data_dir, "labels")), docs
        )

    if model_dir is None:
        return fit_model()
    model_df = Output(spark, model_dir).finish(
        "likelihood_ratio", lambda: fit_model().as_table(spark)
    )
    return LikelihoodRatio.from_table(model_df)
