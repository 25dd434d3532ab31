"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import stages
from blotter.llm.sharding import write_shards
from blotter.llm.tables import read_corpus_table
from blotter.runtime import filesystem
from blotter.runtime.workspace import resolve_output_folder

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("mixing", stages.mix_sources),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` at ``sf_dir`` and return them with shard and slot.

    Each stage's output is written as Parquet under ``output_dir`` (by default, a new folder in
    ``spark.checkpoint.dir``) and read back by the next stage. Output is moved to its final path
    only once complete, so rerunning with the same ``output_dir`` resumes the previous run.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = filesystem.join(folder, name)
        if not filesystem.exists(spark, path):
            temp_path = filesystem.make_temp_path(path)
            stage(spark, docs_df, sf_dir).write.parquet(temp_path)
            filesystem.publish(spark, temp_path, path)
        docs_df = spark.read.parquet(path)
    return docs_df


def main() -> None:
    """Run the pipeline and write one file per shard under ``shards`` in the output folder."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder or URI of documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="where to keep each stage's result and the shards"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    sharded_df = run(spark, args.data_dir, args.output_dir)
    shards_path = filesystem.join(args.output_dir, "shards")
    if not filesystem.exists(spark, shards_path):
        write_shards(sharded_df, shards_path)


if __name__ == "__main__":
    main()
