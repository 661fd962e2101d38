"""Queries that apply the operators to the tables in a corpus directory, with default settings.

The directory contains ``documents (doc_id, text, lang, source)``,
``labels (doc_id, quality, toxic)``, ``pages (page_id, url, html)`` and
``embeddings (vec_id, embedding, label)``, each as ``<name>.parquet``. Unless a path is given,
tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.audit import audit_filters, flag_duplicates
from gridledger.llm.duplicates import find_near_duplicates
from gridledger.llm.frames import join_salted
from gridledger.llm.language import fit_language_model, identify_language
from gridledger.llm.minhash import SimilarityConfig
from gridledger.llm.mixing import MixPlan, mix_sources, word_count
from gridledger.llm.negatives import mine_hard_negatives, quantize_dense
from gridledger.llm.packing import cut_documents, pack_pieces
from gridledger.llm.quality import fit_quality_model, quality_score
from gridledger.llm.search import quantize, find_top_matches
from gridledger.llm.templates import extract_main_text
from gridledger.llm.token_counts import read_vocabulary, token_count
from gridledger.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from gridledger.llm.warc import read_warc, write_warc
from gridledger.scratch import materialize, new_scratch_path
from gridledger.session import PYTHON_SETTINGS, apply_defaults

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
# Adjacent pieces packed together. Smaller values preserve schedule order better but pack worse.
SCHEDULE_WINDOW = 128
# Revisit records per salt bucket when joining them to their original response.
REVISITS_PER_SALT = 256
QUALITY_THRESHOLD = 0.5
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, applying the recommended Python batch limit if the session has none."""
    apply_defaults(spark, PYTHON_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the test split: the third that is held out from training."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def fit_predict_language(docs: DataFrame) -> Column:
    """Predict each text's language with a model fitted on the training split."""
    return identify_language("text", fit_language_model(docs.filter(~held_out())))


def fit_predict_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Predict each text's quality score with a model fitted on the training split.

    The only metadata is the text's size bucket, so no source or language is explicitly favoured.
    """
    metadata = [F.expr("floor(log2(1 + coalesce(octet_length(text), 0)))")]
    return quality_score(
        "text", fit_quality_model(docs, labels.filter(~held_out()), metadata), metadata
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix by word count, weighting sources 1, 2, 3, 1, ... in name order, nulls last."""
    weight_expr = (
        "(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight"
    )
    weights = docs.select("source").distinct().selectExpr("source", weight_expr)
    return mix_sources(docs, word_count("text"), weights)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, and add a checksum to each."""
    pieces = cut_documents(
        docs, tokenizer_file or _get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_scheduled_sequences(
    mixed_docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents in ``slots`` order, keeping repeats of a piece in separate sequences.

    Every piece includes its ``source``, ``epoch`` and ``slot``. The last two are null for documents
    that did not go through source mixing.
    """
    defaults = {"epoch": F.lit(None).cast("int"), "slots": F.lit(None)}
    docs = mixed_docs.withColumns(
        {name: defaults[name] for name in defaults if name not in mixed_docs.columns}
    )
    tokenizer_path = tokenizer_file or _get_tokenizer_path(PACKING_TOKENIZER)
    pieces = cut_documents(
        docs, tokenizer_path, carry=["source", "epoch"], slots="slots"
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")),
        order=["slot"],
        window=SCHEDULE_WINDOW,
        apart=["doc_id", "ids_crc32"],
    )


def sample_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine 10 hard negatives for each of the top 5 positives of every 100th embedding."""
    vector = quantize_dense("embedding", 256).alias("vector")
    quantized_df = embeddings.select(F.col("vec_id").alias("id"), "label", vector)
    return mine_hard_negatives(quantized_df, F.col("id") % 100 == 0)


def _get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix takes from each document, and its source's target."""
    usage = plan_standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = read_vocabulary(model_file or _get_tokenizer_path(COUNTING_VOCABULARY))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_count("text", vocabulary).alias("n_tokens"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, and its predicted label."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_predict_quality(docs, read_table(spark, data_dir, "labels"))
    scored_docs = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's closest language, its score, and whether the match was rejected."""
    docs = read_table(spark, data_dir, "documents")
    predictions = docs.select("doc_id", fit_predict_language(docs).alias("found"))
    return predictions.select("doc_id", held_out(), "found.*").toDF(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their word bigrams, and pick one to keep per cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=2)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's sequence and offset."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return pack_pieces(pieces.drop("ids"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a temporary WARC archive and summarise each page's record."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = materialize(
        read_warc(spark, warc_dir).selectExpr(
            "page_id",
            "record_type",
            "coalesce(refers_to, record_id) AS holder",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    key_counts = revisits.groupBy("holder").count()
    salt_col = F.col("page_id")
    resolved_revisits = join_salted(
        revisits, originals, "holder", key_counts, salt_col, REVISITS_PER_SALT, "left"
    )
    resolved_records = responses.unionByName(
        resolved_revisits, allowMissingColumns=True
    )
    return resolved_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized_df = embeddings.select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    matches = find_top_matches(
        quantized_df.filter("vec_id % 20 = 0"), quantized_df, 20, key="vec_id"
    )
    return matches.withColumnRenamed("match_id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to its URL's text if no rule matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the characters removed as site boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = "bigint(length(text)) AS n_chars"
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", n_chars, "template_chars"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per language for every ordering of five filters, with good and toxic counts.

    The filters reject texts that are short (A), repetitive (B), uppercase-heavy (C), marked up (D)
    or exact duplicates (E).
    """
    texts = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "lang", "coalesce(text, '') AS text"
    )
    words_expr = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0) AS words"
    filter_flags = materialize(
        texts.selectExpr("*", words_expr).selectExpr(
            "doc_id",
            "lang",
            "size(words) < 200 AS A",
            "100L * size(array_distinct(words)) < 50L * size(words) AS B",
            "100L * regexp_count(text, '[A-Z]') > 3L * length(text) AS C",
            "text RLIKE '[#$%&*|]' AS D",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    label_flags = labels.agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    return audit_filters(
        flag_duplicates(filter_flags, "doc_id", "digest").join(
            label_flags, "doc_id", "left"
        ),
        {name: F.col(name) for name in "ABCD"} | {"E": F.col("is_copy")},
        F.col("lang"),
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )
