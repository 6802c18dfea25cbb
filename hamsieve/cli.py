"""Train spam classifiers, score messages and propose labels on Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve import defaults, storage
from hamsieve.operators import kmeans
from hamsieve.operators.classifier import InvalidCheckpoint, validate_checkpoints
from hamsieve.operators.cleaning import PRESETS, TOKENIZERS, Cleaner
from hamsieve.operators.dictionaries import Lemmatizer, StopList
from hamsieve.operators.encoders import HashingEncoder, TokenEncoder
from hamsieve.operators.features import Featurizer
from hamsieve.operators.labels import LAYOUTS, LabelNames
from hamsieve.operators.training import TrainingSettings
from hamsieve.operators.transformer import TransformerEncoder
from hamsieve.operators.vector_table import VectorTable
from hamsieve.plans import labelling, scoring, training
from hamsieve.runtime import create_local_df
from hamsieve.session import build_session
from hamsieve.sources import csv_files
from hamsieve.sources.clusters import save_clusters
from hamsieve.sources.models import FeatureMismatch, ModelSource
from hamsieve.sources.tables import SCHEMAS, is_table, read_table
from hamsieve.streaming import labelling as stream_labelling
from hamsieve.streaming import monitoring
from hamsieve.streaming import scoring as stream_scoring
from hamsieve.streaming.micro_batches import TriggerConfig

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _add_option_with_default(
    parser: ArgumentParser, flag: str, default: Any, help_text: str, **kwargs: Any
) -> None:
    parser.add_argument(
        flag,
        type=type(default),
        default=default,
        help=f"{help_text} (default: %(default)s)",
        **kwargs,
    )


def _add_input_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="input files, or a Parquet table ending in .parquet",
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="where the results are published"
    )


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        required=True,
        help="a model location, or a weights table with --checkpoint",
    )
    parser.add_argument(
        "--checkpoint", help="the model_name to take from a weights table"
    )


def _add_layout_option(parser: ArgumentParser) -> None:
    _add_option_with_default(
        parser,
        "--layout",
        "mail",
        "columns label and text, or v1 and v2 for sms",
        choices=LAYOUTS,
    )


def _add_feature_options(parser: ArgumentParser) -> None:
    encoder_group = parser.add_mutually_exclusive_group(required=True)
    encoder_group.add_argument(
        "--token-vectors", help="encode with this Parquet table of token, token_vector"
    )
    encoder_group.add_argument(
        "--transformer",
        help="encode with the model.onnx and tokenizer.json in this folder or table",
    )
    encoder_group.add_argument(
        "--hashing",
        action="store_true",
        help="encode by feature hashing, without a model",
    )
    _add_option_with_default(
        parser,
        "--cleaning",
        "none",
        "cleaning applied before encoding",
        choices=PRESETS,
    )
    _add_option_with_default(
        parser,
        "--tokenizer",
        "simple",
        "tokenizer used in cleaning",
        choices=TOKENIZERS,
    )
    parser.add_argument(
        "--dictionaries",
        help="folder with noun_lexicon and, optionally, noun_exceptions, stop_words",
    )


def _add_label_options(parser: ArgumentParser) -> None:
    negative, positive = defaults.LABELS
    _add_option_with_default(
        parser, "--negative-label", negative, "hand label of wanted messages, class 0"
    )
    _add_option_with_default(
        parser,
        "--positive-label",
        positive,
        "hand label of the messages to flag, class 1",
    )


def _add_training_options(parser: ArgumentParser) -> None:
    _add_label_options(parser)
    _add_option_with_default(
        parser, "--name", training.TrainingRun.name, "name of the new model"
    )
    _add_option_with_default(
        parser, "--epochs", defaults.EPOCHS, "passes over the examples"
    )
    _add_option_with_default(
        parser, "--learning-rate", defaults.LEARNING_RATE, "step size of the optimizer"
    )
    _add_option_with_default(
        parser,
        "--workers",
        TrainingSettings.workers,
        "copies of the model that train side by side",
    )
    _add_option_with_default(
        parser,
        "--merge-every",
        TrainingSettings.batches_per_merge,
        "batches after which the copies are merged",
    )
    _add_option_with_default(
        parser, "--seed", defaults.SEED, "seed of all random choices"
    )


def _add_labelling_options(parser: ArgumentParser) -> None:
    _add_option_with_default(
        parser,
        "--neighbours",
        defaults.NEIGHBOURS,
        "neighbours that the layout keeps close",
    )
    _add_option_with_default(
        parser, "--clusters", defaults.CLUSTERS, "number of clusters"
    )
    _add_option_with_default(
        parser,
        "--restarts",
        defaults.RESTARTS,
        "k-means runs to choose the cheapest from",
    )
    _add_option_with_default(
        parser, "--seed", defaults.SEED, "seed of all random choices"
    )


def _add_trigger_options(parser: ArgumentParser) -> None:
    _add_option_with_default(
        parser,
        "--files-per-batch",
        TriggerConfig.files_per_batch,
        "most new files in one micro-batch",
    )
    parser.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep running and look for new files, e.g. '30 seconds'",
    )


def _build_featurizer(spark: SparkSession, args: Namespace) -> Featurizer:
    if args.token_vectors:
        encoder = TokenEncoder(read_table(spark, args.token_vectors, "encoder_tokens"))
    elif args.transformer and is_table(args.transformer):
        encoder = TransformerEncoder.from_table(
            read_table(spark, args.transformer, "transformer_files")
        )
    elif args.transformer:
        encoder = TransformerEncoder(spark, args.transformer)
    else:
        encoder = HashingEncoder()
    return Featurizer(encoder, _build_cleaner(spark, args))


def _build_cleaner(spark: SparkSession, args: Namespace) -> Cleaner:
    """Build the text cleaner. Lemmatization requires only the lexicon; stop words default to English."""

    def read_optional_table(name: str) -> DataFrame | None:
        path = f"{args.dictionaries}/{name}.parquet"
        return (
            read_table(spark, path, name)
            if args.dictionaries and storage.exists(spark, path)
            else None
        )

    steps = PRESETS[args.cleaning]
    stop_list = None
    lemmatizer = None
    if "remove_stopwords" in steps:
        stop_words = read_optional_table("stop_words")
        stop_list = (
            StopList.english(spark) if stop_words is None else StopList(stop_words)
        )
    if "lemmatize" in steps:
        lexicon = read_optional_table("noun_lexicon")
        exceptions = read_optional_table("noun_exceptions")
        if lexicon is None:
            raise FileNotFoundError(f"{args.dictionaries} has no noun_lexicon.parquet")
        empty_exceptions = create_local_df(spark, [], SCHEMAS["noun_exceptions"])
        lemmatizer = Lemmatizer(
            lexicon, empty_exceptions if exceptions is None else exceptions
        )
    return Cleaner(steps, stop_list, lemmatizer, args.tokenizer)


def _get_label_names(args: Namespace) -> LabelNames:
    return args.negative_label, args.positive_label


def _build_model_source(args: Namespace) -> ModelSource:
    return ModelSource(args.model, args.checkpoint)


def _build_training_run(args: Namespace) -> training.TrainingRun:
    settings = TrainingSettings(
        epochs=args.epochs,
        learning_rate=args.learning_rate,
        seed=args.seed,
        workers=args.workers,
        batches_per_merge=args.merge_every,
    )
    return training.TrainingRun(
        args.output, args.name, settings, _get_label_names(args)
    )


def _build_labelling_settings(args: Namespace) -> labelling.LabellingSettings:
    return labelling.LabellingSettings(
        args.neighbours, args.clusters, args.restarts, args.seed
    )


def _build_trigger_settings(args: Namespace) -> TriggerConfig:
    return TriggerConfig(args.files_per_batch, args.follow)


def _check_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    report = csv_files.ingest_report(
        csv_files.read_exports(spark, args.input), _get_label_names(args)
    )
    totals = (
        F.sum(name).alias(name) for name in report.columns if name.startswith("n_")
    )
    return report.groupBy("status").agg(F.count("*").alias("n_files"), *totals)


def _check_weights(spark: SparkSession, args: Namespace) -> DataFrame:
    return validate_checkpoints(read_table(spark, args.input, "model_weights"))


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    run = _build_training_run(args)
    featurizer = _build_featurizer(spark, args)
    result = training.train_on_csv_files(
        spark, args.input, run, featurizer, args.layout, args.split_first
    )
    return result.metrics


def _train_and_label(spark: SparkSession, args: Namespace) -> DataFrame:
    texts = spark.read.parquet(args.input).select(
        args.key, F.col("label").cast("string"), "text"
    )
    return training.train_and_label(
        texts, [args.key], _build_training_run(args), _build_featurizer(spark, args)
    ).metrics


def _train_on_vectors(spark: SparkSession, args: Namespace) -> None:
    training.train_on_vectors(
        read_table(spark, args.input, "sentence_vectors"), _build_training_run(args)
    )


def _fine_tune(spark: SparkSession, args: Namespace) -> None:
    training.fine_tune(
        read_table(spark, args.input, "sentence_vectors"),
        _build_model_source(args),
        _build_training_run(args),
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    featurizer = _build_featurizer(spark, args)
    print(
        scoring.score_files(
            spark,
            args.input,
            _build_model_source(args),
            args.output,
            featurizer,
            args.stamp,
        )
    )


def _rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    feed = read_table(spark, args.input, "message_feed")
    featurizer = _build_featurizer(spark, args)
    scoring.store_verdicts(feed, _build_model_source(args), args.output, featurizer)
    return scoring.rescore(spark, args.output, _build_model_source(args), featurizer)


def _label(spark: SparkSession, args: Namespace) -> DataFrame:
    featurizer = _build_featurizer(spark, args)
    settings = _build_labelling_settings(args)
    input_path, layout = args.input, args.layout
    return labelling.label_csv_files(
        spark,
        input_path,
        args.output,
        featurizer,
        layout,
        settings,
        _get_label_names(args),
    )


def _label_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    featurizer = _build_featurizer(spark, args)
    settings = _build_labelling_settings(args)
    return labelling.label_text_files(
        spark, args.input, args.output, featurizer, settings
    )


def _find_clusters(spark: SparkSession, args: Namespace) -> DataFrame:
    clustering = kmeans.fixed_start(
        VectorTable(read_table(spark, args.input, "sentence_vectors"))
    )
    return save_clusters(spark, clustering, args.output).select(
        "cluster", "n_members", "cost"
    )


def _make_stream_scoring_command(job: Callable[..., DataFrame]) -> Command:
    def run(spark: SparkSession, args: Namespace) -> DataFrame:
        return job(
            spark,
            args.input,
            _build_model_source(args),
            args.output,
            _build_featurizer(spark, args),
            _build_trigger_settings(args),
        )

    return run


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    table = stream_scoring.get_verdicts_table(spark, args.input)
    for folder in table.superseded_folders():
        print(f"no longer needed: {folder}")
    return table.compact(args.output)


def _stream_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    models = [_build_model_source(args)]
    trigger = _build_trigger_settings(args)
    return monitoring.track_metrics(
        spark, args.input, models, args.output, trigger, _get_label_names(args)
    )


def _stream_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    featurizer = _build_featurizer(spark, args)
    trigger = _build_trigger_settings(args)
    return stream_labelling.vectorize_corpus(
        spark, args.input, args.layout, args.output, featurizer, trigger
    )


def _stream_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    featurizer = _build_featurizer(spark, args)
    trigger = _build_trigger_settings(args)
    return stream_labelling.label_feed(
        spark, args.input, args.centres, args.output, featurizer, trigger
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hamsieve", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        summary: str,
        command: Command,
        *option_groups: Callable,
        **option_defaults: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for add_options in (_add_input_option, *option_groups):
            add_options(subparser)
        subparser.set_defaults(command=command, **option_defaults)
        return subparser

    text_options = (_add_output_option, _add_feature_options)
    scoring_options = (*text_options, _add_model_options)
    vector_options = (_add_output_option, _add_model_options)

    add_command(
        "check-csv",
        "count the faults and classes in labelled CSV files",
        _check_csv,
        _add_label_options,
    )
    add_command(
        "check-weights", "validate the checkpoints of a weights table", _check_weights
    )

    train_parser = add_command(
        "train",
        "train on labelled CSV files",
        _train,
        *text_options,
        _add_layout_option,
        _add_training_options,
    )
    train_parser.add_argument(
        "--split-first",
        action="store_true",
        help="hold out the test set before balancing",
    )
    train_and_label_parser = add_command(
        "train-and-label",
        "label all rows of a partly labelled table",
        _train_and_label,
        *text_options,
    )
    _add_training_options(train_and_label_parser)
    _add_option_with_default(
        train_and_label_parser,
        "--key",
        "doc_id",
        "column that identifies a row, beside label and text",
    )
    add_command(
        "train-on-vectors",
        "train on labelled vectors",
        _train_on_vectors,
        _add_output_option,
        _add_training_options,
    )
    add_command(
        "fine-tune",
        "tune a model on labelled vectors",
        _fine_tune,
        *vector_options,
        _add_training_options,
    )

    score_parser = add_command(
        "score",
        "write a verdict for each line of message files",
        _score,
        *scoring_options,
    )
    score_parser.add_argument(
        "--stamp",
        metavar="YYYYmmdd_HHMMSS",
        help="name of the run, to complete a stopped one",
    )
    add_command(
        "rescore",
        "bring the feed's stored daily verdicts up to a model",
        _rescore,
        *scoring_options,
    )

    clustering_options = (*text_options, _add_labelling_options)
    csv_options = (_add_layout_option, _add_label_options)
    add_command(
        "label",
        "propose labels for CSV files",
        _label,
        *clustering_options,
        *csv_options,
        cleaning="lemmas",
        layout="sms",
    )
    add_command(
        "label-lines",
        "propose labels for message files",
        _label_lines,
        *clustering_options,
        cleaning="lemmas",
    )
    add_command(
        "find-clusters",
        "find and save cluster centres of vectors",
        _find_clusters,
        _add_output_option,
    )

    for name, summary, job in (
        (
            "stream-score",
            "append a verdict for each arriving message",
            stream_scoring.score_feed,
        ),
        (
            "stream-upsert",
            "keep the current verdict of each message",
            stream_scoring.upsert_verdicts,
        ),
        (
            "stream-files",
            "score message files as they arrive",
            stream_scoring.score_file_stream,
        ),
        (
            "stream-hourly",
            "track the feed's spam share per hour",
            monitoring.track_hourly_spam_rate,
        ),
    ):
        add_command(
            name,
            summary,
            _make_stream_scoring_command(job),
            *scoring_options,
            _add_trigger_options,
        )
    add_command(
        "compact",
        "publish the verdicts of stream-upsert as plain Parquet",
        _compact,
        _add_output_option,
    )
    metrics_options = (*vector_options, _add_trigger_options, _add_label_options)
    add_command(
        "stream-metrics",
        "track metrics on labelled vectors",
        _stream_metrics,
        *metrics_options,
    )
    streaming_options = (*text_options, _add_trigger_options)
    add_command(
        "stream-vectors",
        "embed arriving messages",
        _stream_vectors,
        *streaming_options,
        _add_layout_option,
        cleaning="lemmas",
    )
    stream_labels_parser = add_command(
        "stream-labels",
        "label arriving messages by cluster",
        _stream_labels,
        *streaming_options,
        cleaning="lemmas",
    )
    stream_labels_parser.add_argument(
        "--centres", required=True, help="the output of find-clusters"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        "lemmatize" in PRESETS[getattr(args, "cleaning", "none")]
        and not args.dictionaries
    ):
        parser.error(f"--cleaning {args.cleaning} needs --dictionaries")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hamsieve").setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.master), args)
    except (
        FileNotFoundError,
        FileExistsError,
        InvalidCheckpoint,
        FeatureMismatch,
    ) as exc:
        raise SystemExit(f"hamsieve: {exc}") from exc
    if result is not None:
        result.show()
