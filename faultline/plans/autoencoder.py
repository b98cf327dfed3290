"""Autoencoder jobs on server telemetry: a 38-21-14-21-38 network per machine trained on
scaled clean training readings (15 epochs, batch 128, last 10% held out), scoring by
reconstruction error and flagging above mean + 3 population std of the scored batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.detectors.autoencoder import fit_autoencoder, score_autoencoder
from faultline.operators.thresholds import threshold_stddev
from faultline.plans import telemetry as tel
from faultline.plans.neighbours import scaled_inputs
from faultline.sources.telemetry import CHANNELS

BY = ["machine_id"]
EPOCHS = 15
BATCH = 128
SEED = 42


def telemetry_autoencoders(spark: SparkSession, data_dir: str):
    """(model, history, train, test) for every machine."""
    train, test = scaled_inputs(tel.clean(spark, data_dir))
    model, history = fit_autoencoder(train, BY, "seq", CHANNELS, epochs=EPOCHS, batch_size=BATCH, seed=SEED)
    return model, history, train, test


def autoencoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and epoch: mean training batch loss, with the rows used for fitting and
    validation and the final held-out loss."""
    model, history, _, _ = telemetry_autoencoders(spark, data_dir)
    return history.join(model.select(*BY, "n_train", "n_val", "val_loss"), on=BY) \
        .select("machine_id", "epoch", "loss", "n_train", "n_val", "val_loss")


def autoencoder_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean test reading without null channels: its reconstruction error."""
    model, _, _, test = telemetry_autoencoders(spark, data_dir)
    return score_autoencoder(test, model, BY, "seq", CHANNELS).select("machine_id", "seq", "score")


def autoencoder_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test readings flagged when their error exceeds the machine's batch mean + 3 std."""
    scored = autoencoder_score(spark, data_dir)
    return threshold_stddev(scored, "score", 3.0, BY).select("machine_id", "seq", "score", "threshold",
                                                             F.col("prediction").cast("int"))
