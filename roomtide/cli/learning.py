"""Commands for data profiling, model training and inference."""

from __future__ import annotations

from dataclasses import replace

from roomtide.cli.options import Job, command
from roomtide.cli.streams import STREAM_OPTIONS, build_schedule
from roomtide.ml.profiles import DatasetProfile
from roomtide.ml.room_forecasts import forecast_rooms
from roomtide.ml.scoring import start_scoring
from roomtide.ml.training import Workspace
from roomtide.sources.inputs import read_table_stream
from roomtide.streaming.runner import await_queries


@command("--data", "--report", "--datasets", "--parameters")
def profile(job: Job) -> None:
    """Profile the training datasets and write the data for exploratory charts."""
    print(
        DatasetProfile(job.spark, job.data, job.chosen(job.datasets)).write_report(
            job.report
        )
    )


@command("--data", "--workspace", "--datasets", "--stages", "--parameters")
def train(job: Job) -> None:
    """Build features, train models and write reports, or run a subset of these stages."""
    Workspace(job.spark, job.workspace).run(
        job.data, job.chosen(job.datasets), job.stages
    )


@command("dataset", "--csv", "--target", "--workspace", "--parameters")
def train_csv(job: Job) -> None:
    """Train and evaluate a dataset's model on a user-supplied CSV export, inferring its schema."""
    (dataset,) = job.chosen([job.dataset])
    dataset = replace(dataset, target=job.target or dataset.target)
    Workspace(job.spark, job.workspace).run_on_csv(job.csv, dataset)


@command("dataset", *STREAM_OPTIONS, "--workspace", "--parameters")
def score(job: Job) -> None:
    """Score a stream of raw rows with the latest saved model."""
    (dataset,) = job.chosen([job.dataset])
    saved_model = Workspace(job.spark, job.workspace).saved_model(dataset)
    input_stream = read_table_stream(
        job.spark, job.data, dataset.table, job.files_per_batch
    )
    await_queries(
        start_scoring(
            input_stream, dataset, saved_model, job.store, build_schedule(job)
        )
    )


@command("--data", "--warehouse", "--now")
def publish_forecasts(job: Job) -> None:
    """Insert energy and occupancy forecasts for every room into the predictions table."""
    forecasts = forecast_rooms(
        job.read("sensor_readings"), job.read("rooms"), job.moment
    )
    job.store.table("ml_predictions").insert_absent(forecasts)
