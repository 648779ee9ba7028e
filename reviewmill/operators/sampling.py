"""Exact-size random sampling of labeled reviews for manual inspection or annotation.

Sampling selects the reviews with the smallest seeded hashes, so the same seed and rows give the same sample
regardless of input order or partitioning. The input must have one row per review_id.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmill.functions.identity import DEFAULT_SEED, seeded_hash
from reviewmill.functions.outcomes import outcome
from reviewmill.labels import ABSTAIN, CONFLICT, MODEL_LABELS
from reviewmill.operators.joins import prepare_lookup

GLOBAL_SAMPLE = "GLOBAL"

_REVIEW_COLUMNS = (
    "review_id",
    "cleaned_review_text",
    "rating",
    "weak_label",
    "weak_label_status",
)


@dataclass(frozen=True)
class SamplingDesign:
    """Sample sizes for an annotation sheet, per stratum (a weak label or a status) and across all reviews.

    Stratification ensures annotators see rare labels; the global sample reveals the bias this introduces. An
    independent global sample may overlap with a stratum's sample, leaving the sheet one row short per overlap.
    """

    quotas: Mapping[str, int] = field(
        default_factory=lambda: dict.fromkeys(MODEL_LABELS, 60)
        | {ABSTAIN: 100, CONFLICT: 20}
    )
    global_rows: int = 20
    independent_global_draw: bool = True
    seed: int = DEFAULT_SEED

    @property
    def rows(self) -> int:
        """The number of rows in a full sheet."""
        return sum(self.quotas.values()) + self.global_rows


DEFAULT_SAMPLING_DESIGN = SamplingDesign()


def draw(
    labeled: DataFrame,
    quotas: Mapping[str, int],
    seed: int = DEFAULT_SEED,
    salt: str = "sample",
) -> DataFrame:
    """Sample up to the quota from each stratum in ``quotas``. The GLOBAL_SAMPLE quota samples from all rows.

    Samples are independent. Adds ``draw`` (the sample name), ``slot`` (the review's 1-based rank in the sample)
    and ``candidates`` (the size of the sampled population).

    To avoid a large sort, a log-scale histogram of the hashes is computed first. It gives an upper bound on the
    hashes that can be selected, leaving at most about twice the quota to rank.
    """
    sample_names = [outcome()] if quotas.keys() - {GLOBAL_SAMPLE} else []
    sample_names += [F.lit(GLOBAL_SAMPLE)] if GLOBAL_SAMPLE in quotas else []
    sample_hash = seeded_hash(F.struct("draw", "review_id"), seed, salt)
    candidates = (
        labeled.withColumn("draw", F.explode(F.array(*sample_names)))
        .filter(F.col("draw").isin(*quotas))
        .withColumn("_number", sample_hash)
    )
    hash_bucket = F.floor(F.log2(F.col("_number") + 1.0))
    quota = F.create_map(*[F.lit(item) for entry in quotas.items() for item in entry])[
        F.col("draw")
    ]
    preceding_count = F.sum("count").over(
        Window.partitionBy("draw").orderBy("magnitude")
    ) - F.col("count")
    thresholds = (
        candidates.groupBy("draw", hash_bucket.alias("magnitude"))
        .count()
        .withColumn("needed", preceding_count < quota)
        .groupBy("draw")
        .agg(
            F.sum("count").alias("candidates"),
            F.max(F.when(F.col("needed"), F.col("magnitude"))).alias("_limit"),
        )
    )
    return (
        candidates.join(prepare_lookup(thresholds, at_most=len(quotas)), "draw")
        .filter(hash_bucket <= F.col("_limit"))
        .withColumn(
            "slot",
            F.row_number().over(
                Window.partitionBy("draw").orderBy("_number", "review_id")
            ),
        )
        .filter(F.col("slot") <= quota)
        .drop("_number", "_limit")
    )


def sample_annotation_sheet(
    labeled: DataFrame, design: SamplingDesign = DEFAULT_SAMPLING_DESIGN
) -> DataFrame:
    """Sample the rows of an annotation sheet, assigning annotation_id in random order to hide the strata."""
    # Oversampling to the full sheet size leaves enough global rows after removing overlaps with the strata.
    global_quota = design.global_rows if design.independent_global_draw else design.rows
    quotas = {**design.quotas, GLOBAL_SAMPLE: global_quota}
    sampled = draw(labeled.select(*_REVIEW_COLUMNS), quotas, design.seed, "sheet")

    is_global = F.col("draw") == GLOBAL_SAMPLE
    random_order = Window.orderBy(
        seeded_hash("review_id", design.seed, "order"), "review_id"
    )
    # At most twice the sheet size remains, so a single partition is enough.
    return (
        sampled.coalesce(1)
        .withColumn(
            "_time_drawn",
            F.row_number().over(Window.partitionBy("review_id").orderBy(is_global)),
        )
        .filter(F.col("_time_drawn") == 1)
        .withColumn(
            "slot", F.row_number().over(Window.partitionBy("draw").orderBy("slot"))
        )
        .filter(~is_global | (F.col("slot") <= design.global_rows))
        .select(
            "draw",
            "slot",
            F.row_number().over(random_order).cast("long").alias("annotation_id"),
            *_REVIEW_COLUMNS
        )
    )


def sample_label_examples(
    labeled: DataFrame, size: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` reviews per weak label, and include each label's total review count."""
    return draw(
        labeled.select(*_REVIEW_COLUMNS),
        dict.fromkeys(MODEL_LABELS, size),
        seed,
        "examples",
    ).select(
        "weak_label",
        "slot",
        F.col("candidates").alias("label_total"),
        "review_id",
        "cleaned_review_text",
        "rating",
    )
