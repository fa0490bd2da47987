"""Example user-defined models with dummy weights and prediction logic for tests."""

import os
import threading
from pathlib import Path

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql.functions import avg, lit


class UnpicklableScaler:
    """An unpicklable frozen model that logs the loading process's PID to the file named in its checkpoint."""

    def __init__(self, path, context, horizon):
        self.lock = threading.Lock()
        self.factor = float(Path(path, "factor").read_text())
        self.horizon = horizon
        with open(Path(path, "log").read_text(), "a") as log_file:
            print(os.getpid(), file=log_file)

    def __call__(self, contexts):
        with self.lock:
            return self.factor * contexts[:, : self.horizon]


class MeanModel(Model):
    """A model that predicts a constant and does not support ML persistence."""

    mean = 0.0

    def _transform(self, dataset):
        return dataset.withColumn("prediction", lit(self.mean))


class MeanRegressor(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    kind = MeanModel

    def _fit(self, dataset):
        model = self.kind()
        model.mean = dataset.select(avg("label")).first()[0]
        return model


class ParamsOnlyModel(MeanModel, DefaultParamsReadable, DefaultParamsWritable):
    """A model that persists its Params but not its fitted state."""


class ParamsOnlyRegressor(MeanRegressor):
    kind = ParamsOnlyModel
