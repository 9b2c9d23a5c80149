"""How the default model treats groups of applicants: refusals, missed defaults and wrong refusals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.operators.models import ForestParams
from creditpulse.plans import model_data as md
from creditpulse.plans.decision_threshold import out_of_fold
from creditpulse.session import materialize
from creditpulse.sources.tables import read_table

KEY, TARGET = md.KEY, md.TARGET
DAYS_PER_DECADE = 3652.5


def group_outcomes(scored: DataFrame, attributes: list[str]) -> DataFrame:
    """Outcomes of every group of each attribute, from rows with ``label`` and ``refused``.

    A missing value is a group of its own. ``approval_ratio`` compares the share of a group that is not refused with
    that of the attribute's largest group (ties: the smallest name); it is null where nobody of that group is accepted.
    """
    each = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group")) for a in attributes])
    default, refused = F.col("label") == 1, F.col("refused")
    groups = materialize(scored.select("label", "refused", F.inline(each)).groupBy("attribute", "group").agg(
        F.count("*").alias("applications"), F.count_if(default).alias("defaults"), F.count_if(refused).alias("refused"),
        F.count_if(default & ~refused).alias("missed"), F.count_if(~default & refused).alias("wrongly_refused")))
    accepted = 1 - F.col("refused") / F.col("applications")
    by_size = F.struct(-F.col("applications"), F.col("group").isNull(), F.col("group"))
    largest = groups.groupBy("attribute").agg(F.min_by(accepted, by_size).alias("usual"))
    return groups.join(largest, "attribute").withColumn("approval_ratio", F.try_divide(accepted, "usual")).drop("usual")


def group_fairness_audit(spark: SparkSession, tables_dir: str, params: ForestParams | None = None,
                         k: int = 5) -> DataFrame:
    """Outcomes by gender, age decade and family status, from forests that did not learn from the applicant's fold."""
    data = md.prepared(spark, tables_dir)[0]
    kept = data.rows.where("_present").select(KEY, F.col(TARGET).cast("double").alias("label"))
    scored = out_of_fold(data, kept, params or ForestParams(), k).select(
        KEY, "label", (F.col("probability") > 0.5).alias("refused"))
    decade = (10 * F.floor(-F.col("DAYS_BIRTH") / DAYS_PER_DECADE)).cast("long")
    people = read_table(spark, tables_dir, "application_train").select(
        KEY, "CODE_GENDER", "NAME_FAMILY_STATUS", decade.alias("AGE"))
    return group_outcomes(scored.join(people, KEY), ["CODE_GENDER", "AGE", "NAME_FAMILY_STATUS"])
