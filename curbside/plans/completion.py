"""Fill in the counties that tickets lack, with a model that can be saved and used again."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import apply_rules, load_rules
from curbside.plans.county import FEATURE_SOURCE_COLUMNS
from curbside.plans.models import WITH_CATEGORIES, encoding_stages

TICKET_COLUMNS = ["summons_number", "violation_county", *FEATURE_SOURCE_COLUMNS]


def fit_county_model(training: DataFrame) -> PipelineModel | None:
    """A decision tree over weekday, hour, issuer precinct, agency and violation code.

    ``training`` has these columns, ``county`` and its number ``target``; without any row
    there is no model.  The model adds ``predicted_county`` to rows that have all five
    columns, and needs nothing else: it can be saved, loaded and applied to later tickets.
    """
    classes = training.select("target", "county").distinct().orderBy("target").collect()
    if not classes:
        return None
    # a tree needs two rows and two classes, even if the tickets show only one
    if len(classes) == 1:
        training = training.union(training)
    nominal = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(classes))}}
    labelled = training.withColumn("label", F.col("target").cast("double").alias("label", metadata=nominal))
    categories = SQLTransformer(
        statement=f"SELECT *, {', '.join(f'{text} AS {name}' for name, text in WITH_CATEGORIES.items())} FROM __THIS__"
    )
    # enough bins to tell every precinct from the next
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol="label", maxDepth=10, maxBins=256)
    fitted = Pipeline(stages=[categories, *encoding_stages(), tree]).fit(labelled)
    names = IndexToString(
        inputCol="prediction", outputCol="predicted_county", labels=[row["county"] for row in classes]
    )
    return PipelineModel([*fitted.stages, names])


def complete_counties(tickets: DataFrame, rules: DataFrame, model: PipelineModel | None) -> DataFrame:
    """One row per ticket with its ``county`` and where it comes from (``source``): the
    recorded one where the county rules keep it, else the model's if the ticket has all that
    the model looks at, else ``unknown``.  Without a model, predicted counties are NULL."""
    recorded = apply_rules(F.col("violation_county"), load_rules(rules, "corrected"))
    has_features = F.lit(True)
    for column in FEATURE_SOURCE_COLUMNS:
        has_features &= F.col(column).isNotNull()
    rows = tickets.select(*TICKET_COLUMNS, recorded.alias("recorded_county")).withColumn(
        "source",
        F.when(F.col("recorded_county").isNotNull(), "recorded").when(has_features, "predicted").otherwise("unknown"),
    )
    known = rows.filter("source <> 'predicted'").withColumn("predicted_county", F.lit(None).cast("string"))
    guessed = rows.filter("source = 'predicted'")
    guessed = model.transform(guessed) if model else guessed.withColumn("predicted_county", F.lit(None).cast("string"))
    columns = ["summons_number", "violation_county", "recorded_county", "source"]
    county = F.coalesce("recorded_county", "predicted_county").alias("county")
    return known.select(*columns, county).union(guessed.select(*columns, county))
