"""Stages from a vector, an array or one of MLlib's, to a label. Labels are texts and need no indexer."""

from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    lit,
    map_from_arrays,
    map_values,
    posexplode,
    sqrt,
    when,
)

from mailmill.functions.vectors import is_finite, squared_distance
from mailmill.ml.params import Stage, declare_param
from mailmill.models.labels import count_labels, label_name
from mailmill.models.network import Network, Training
from mailmill.models.progress import Epoch, Validation
from mailmill.sources.scratch import Workspace

# Each field of `Training`, and the parameter that sets it.
_TRAINING_PARAMS = {
    "batch_size": "batchSize",
    "epochs": "maxEpochs",
    "learning_rate": "learningRate",
    "dropout": "dropout",
    "hidden_units": "hiddenUnits",
    "seed": "seed",
    "batches_per_step": "batchesPerStep",
    "max_steps": "maxSteps",
}


def training_params(training: Training) -> dict:
    """The same settings as keywords for `NetworkClassifier`."""
    return {_TRAINING_PARAMS[field]: value for field, value in asdict(training).items()}


class _ClassifierStage(Stage, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    DEFAULTS = {"featuresCol": "embedding"}

    def _vector(self, dataset: DataFrame) -> Column:
        name = self.getFeaturesCol()
        return (
            vector_to_array(col(name))
            if isinstance(dataset.schema[name].dataType, VectorUDT)
            else col(name)
        )

    def _examples(self, dataset: DataFrame) -> DataFrame:
        label = col(self.getLabelCol()).cast("string")
        return dataset.select(
            label.alias("label"), self._vector(dataset).alias("embedding")
        )


class _NetworkStage(_ClassifierStage):
    probabilityCol = declare_param(
        "probabilityCol",
        "a column for each label's probability",
        TypeConverters.toString,
    )
    DEFAULTS = {**_ClassifierStage.DEFAULTS, "probabilityCol": None}


class NetworkClassifier(_NetworkStage, Estimator):
    """Trains a `Network`, whose `fit` explains the settings. Rows without a label or a vector are left out."""

    batchSize = declare_param("batchSize", "rows per batch", TypeConverters.toInt)
    maxEpochs = declare_param("maxEpochs", "passes over the rows", TypeConverters.toInt)
    learningRate = declare_param(
        "learningRate", "Adam's step size for one batch", TypeConverters.toFloat
    )
    dropout = declare_param(
        "dropout",
        "the share of hidden units that a training row leaves out",
        TypeConverters.toFloat,
    )
    hiddenUnits = declare_param(
        "hiddenUnits", "the width of the hidden layer", TypeConverters.toInt
    )
    seed = declare_param(
        "seed",
        "decides the first weights, the batches and the dropout",
        TypeConverters.toInt,
    )
    batchesPerStep = declare_param(
        "batchesPerStep", "batches whose gradients make one step", TypeConverters.toInt
    )
    maxSteps = declare_param(
        "maxSteps",
        "steps per epoch beyond which steps grow instead",
        TypeConverters.toInt,
    )
    numTasks = declare_param(
        "numTasks",
        "tasks to share an epoch, which doesn't affect the model",
        TypeConverters.toInt,
    )
    validationShare = declare_param(
        "validationShare",
        "the share of rows that judge the epochs",
        TypeConverters.toFloat,
    )
    patience = declare_param(
        "patience",
        "epochs without a gain on those rows that end the training",
        TypeConverters.toInt,
    )
    initialNetwork = declare_param(
        "initialNetwork", "the `network` of a trained model to go on from"
    )
    checkpointPath = declare_param(
        "checkpointPath",
        "a shared folder from which a run resumes",
        TypeConverters.toString,
    )
    DEFAULTS = {
        **_NetworkStage.DEFAULTS,
        **training_params(Training()),
        **dict.fromkeys(("numTasks", "patience", "initialNetwork", "checkpointPath")),
        "validationShare": 0.0,
    }

    def _fit(self, dataset: DataFrame) -> "NetworkModel":
        value = self.getOrDefault
        share = value(self.validationShare)
        patience = value(self.patience)
        initial = value(self.initialNetwork)
        network = Network.fit(
            self._examples(dataset),
            Training(
                **{field: value(name) for field, name in _TRAINING_PARAMS.items()}
            ),
            value(self.numTasks),
            validation=Validation(share, patience) if share or patience else None,
            start=initial and Network.from_settings(**initial),
            checkpoint_path=value(self.checkpointPath),
        )
        return self._copyValues(NetworkModel(network=network.settings()))


class NetworkModel(_NetworkStage, Model):
    """A trained network. Its size follows from its layers, not from the data."""

    network = declare_param("network", "labels, settings and weights")

    @property
    def history(self) -> list[Epoch]:
        """How each epoch did, if the training had a `validationShare`."""
        return self._network().history

    def trainer(self, **params) -> NetworkClassifier:
        """An estimator that goes on from this model's weights, with its columns and settings but for `params`."""
        columns = ("featuresCol", "labelCol", "predictionCol", "probabilityCol")
        inherited = {
            name: self.getOrDefault(name) for name in columns
        } | training_params(self._network().training)
        return NetworkClassifier(
            **inherited | params, initialNetwork=self.getOrDefault(self.network)
        )

    def _network(self) -> Network:
        return Network.from_settings(**self.getOrDefault(self.network))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = self._network()
        vector = self._vector(dataset)
        answers = {self.getPredictionCol(): network.classify(vector)}
        if name := self.getOrDefault(self.probabilityCol):
            answers[name] = network.probabilities(vector)
        return dataset.withColumns(answers)


class NearestCentroid(_ClassifierStage, Estimator):
    """Takes the mean vector of each label as its centre, which needs only a handful of examples."""

    def _fit(self, dataset: DataFrame) -> "NearestCentreModel":
        with Workspace(dataset.sparkSession) as work:
            examples = (
                work.stage(self._examples(dataset))
                .dropna()
                .filter(is_finite(col("embedding")))
            )
            centres = {label: [] for label in count_labels(examples)}
            entries = examples.select("label", posexplode("embedding"))
            for label, _, mean in sorted(
                entries.groupBy("label", "pos").avg("col").collect()
            ):
                centres[label].append(mean)
        return self._copyValues(NearestCentreModel(centres=centres))


class NearestCentreModel(_ClassifierStage, Model):
    """Adds a map of each label's Euclidean distance, and the nearest label, the first among equals.

    With fewer than two centres there is nothing to choose between, and both are null.
    """

    centres = declare_param("centres", "a vector for each label")
    distancesCol = declare_param(
        "distancesCol", "the column for the distances", TypeConverters.toString
    )
    DEFAULTS = {**_ClassifierStage.DEFAULTS, "distancesCol": "distances"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centres, name, vector = *map(
            self.getOrDefault, (self.centres, self.distancesCol)
        ), self._vector(dataset)
        labels = sorted(centres)
        apart = array(
            *(sqrt(squared_distance(vector, lit(centres[label]))) for label in labels)
        )
        distances = map_from_arrays(
            lit(labels).cast("array<string>"), apart.cast("array<double>")
        )
        measured = dataset.withColumn(
            name, when(is_finite(vector) & (len(labels) > 1), distances)
        )
        nearest = array_position(map_values(name), array_min(map_values(name))) - 1
        return measured.withColumn(self.getPredictionCol(), label_name(nearest, labels))
