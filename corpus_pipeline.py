"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except packing preserve the input columns, including extra columns of any name; mixing adds two
schedule columns that packing consumes. An empty input produces an empty output at every stage.
Texts are never truncated.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridledger import files
from gridledger.llm import queries
from gridledger.llm.duplicates import drop_near_duplicates
from gridledger.llm.mixing import schedule_by_mix
from gridledger.scratch import scratch_scope
from gridledger.session import start_session
from gridledger.sources.versions import VersionLog


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text matches no known language, is null, or contains no letters.

    Rows with a null ``lang`` are excluded from training but still classified. Duplicate rows get
    the same prediction.
    """
    return docs.filter(~queries.fit_predict_language(docs)["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a model trained on the corpus's ``labels``.

    Scores equal to the threshold are kept. If no document is labeled, all rows are kept. Null text
    is scored as an empty string.
    """
    score = queries.fit_predict_quality(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Documents are linked when they share 80% of their five-word shingles. Identical rows are kept
    once. Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to reach each source's target share of words.

    Upsampled copies keep their id. Adds the schedule columns ``epoch`` and ``slots``, overwriting
    any existing ones. A null source is treated as its own source, and documents with no words are
    dropped.
    """
    return schedule_by_mix(docs, queries.plan_standard_mix(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, sequence and sequence offset.

    When ordered by ``sequence_id``, sequences follow the mixing schedule, so any contiguous range
    approximates the target shares. Every copy of a document is packed, but copies are never
    adjacent. Null or empty text yields only the end token.
    """
    return queries.pack_scheduled_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents``, materializing each result as Parquet.

    Results are written to scratch tables, and only the final one is retained after the call.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_scope(spark) as materialize_result:
        for stage in upstream_stages:
            with scratch_scope(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage to ``output_dir`` and return results by name.

    Rerunning after a failure resumes from the interrupted stage. The corpus must not change between
    runs. Raises ``ValueError`` if ``output_dir`` holds checkpoints from another corpus directory.
    """
    checkpoint_log = VersionLog(spark, output_dir)
    origin = files.qualify_path(spark, corpus_dir)
    if checkpoint_log.current.get("origin", origin) != origin:
        raise ValueError(
            f"{output_dir} holds the results for {checkpoint_log.current['origin']}"
        )
    docs = queries.read_table(spark, corpus_dir, "documents")
    results = {}
    for name, stage in STAGES:
        if name not in checkpoint_log.current:
            attempt_dir = f"{name}-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, corpus_dir).write.parquet(
                    f"{output_dir}/{attempt_dir}"
                )
            checkpoint_log.publish(
                checkpoint_log.current | {"origin": origin, name: attempt_dir}
            )
        docs = results[name] = spark.read.parquet(
            f"{output_dir}/{checkpoint_log.current[name]}"
        )
    return results


def main(arguments: Sequence[str] | None = None) -> None:
    """Prepare a corpus for training and print the row count after each stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; name it again to resume"
    )
    args = parser.parse_args(arguments)
    for name, df in run_with_checkpoints(
        start_session(), args.corpus, args.output
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
