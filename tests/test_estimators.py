"""The pyspark.ml stages compose in a Pipeline and survive save and load."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml import Pipeline, PipelineModel

from propensa.estimators import CreditSegmenter, ProfilePreprocessor, PropensityClassifier
from propensa.plans import features


def test_pipeline_fits_scores_and_round_trips(spark, sf001):
    profiles, _ = features.fitted(spark, sf001)
    pipe = Pipeline(stages=[ProfilePreprocessor(), PropensityClassifier(epochs=2), CreditSegmenter()])
    model = pipe.fit(profiles)
    out = model.transform(profiles).select("customer_unique_id", "probability", "score_credito", "segmento")
    assert out.count() == profiles.count()
    path = os.path.join(tempfile.mkdtemp(prefix="propensa-ml-"), "model")
    model.write().save(path)
    again = PipelineModel.load(path).transform(profiles).select(out.columns)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    assert again.filter("probability < 0 or probability > 1").count() == 0
