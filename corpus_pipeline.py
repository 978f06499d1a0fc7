"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first three preserve the document schema; the last returns one row per packed chunk.
"""

from pyspark.sql import DataFrame, SparkSession

from depotline.llm import stages

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("quality_classifier", stages.keep_good_quality),
    ("near_dedup", stages.keep_one_of_near_duplicates),
    ("best_fit_packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each stage's output."""
    return stages.run_stages(spark, sf_dir, [stage for _, stage in STAGES])
