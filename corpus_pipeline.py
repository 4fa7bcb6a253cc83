"""Pipeline that converts raw documents into packed training sequences.

Filters out low-quality and toxic documents, keeps one document per near-duplicate cluster,
redacts secrets with a placeholder, then tokenizes and packs the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltide.llm import stages
from celltide.llm.corpus import materialize
from celltide.llm.queries import table
from celltide.runtime import run_folder

STAGES = [
    ("quality", stages.drop_low_quality),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, write the sequences to ``output``, and return them.

    Each stage's result is written as Parquet and read back. Intermediate results go to a run
    directory under the shared directory, and its path is logged. Delete the run directory when
    done, because the early stages' results contain unredacted secrets.

    ``output`` must not already exist. If omitted, the sequences also go to the run directory.
    """
    docs = table(spark, sf_dir, "documents")
    with run_folder(spark, "pipeline") as run_dir:
        for stage_num, (name, stage) in enumerate(STAGES, 1):
            path = (
                output
                if output and stage_num == len(STAGES)
                else f"{run_dir}/{stage_num}-{name}"
            )
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs
