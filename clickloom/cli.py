"""Jobs that turn ad-impression logs into features and click scores.

Every command can be safely rerun with the same arguments after an interruption.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.learners import DEEP_TREES, LEAF_TREES, STANDARD_TREES, Boosting
from clickloom.models.vectors import FeatureSet
from clickloom.operators.cleaning import append, union_logs
from clickloom.plans import (
    diagnostics,
    features,
    incremental,
    model_reports,
    scoring,
    stacking,
)
from clickloom.plans.backtest import backtest_job
from clickloom.plans.delivery_scoring import delivery_scoring_job, fit_delivery_scorer
from clickloom.plans.ingest import ingest_files, land_files, build_validation_report
from clickloom.plans.serving import SERVING_TREES, Enricher, Scorer
from clickloom.schema import IMPRESSION_SCHEMA
from clickloom.session import get_or_create_session
from clickloom.sources.folders import Folder
from clickloom.sources.tables import stream_log
from clickloom.streaming import jobs

Command = Callable[[SparkSession, Namespace, Folder], object]


def ingest(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Parse tab-separated files into a typed table and a quarantine table."""
    ingest_files(args.files, out)


def validate(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Write a CSV report of the valid and rejected lines in each file."""
    out.csv(
        "validation", build_validation_report(land_files(args.files, out / "landing"))
    )


def build_features(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Save the base table, the feature blocks and the sparse design matrix."""
    features.build_features(
        union_logs(_read_logs(spark, args)), out, args.stages, args.zone
    )


def score(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Score with one deep-tree model per fold."""
    feature_set = _load_features(spark, args)
    learner = _build_learner(args)
    scoring.fold_job(feature_set, out, learner, args.folds, keep_models=True)


def score_holdout(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Score with a single model, holding out 15% of the labelled rows."""
    scoring.holdout_job(_load_features(spark, args), out, _build_learner(args))


def score_seeds(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Score with fold models for several fold seeds, and average the predictions."""
    feature_set = _load_features(spark, args)
    learner = _build_learner(args)
    scoring.multi_seed_job(
        feature_set, out, learner, args.folds, args.seeds, keep_models=True
    )


def score_leaves(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Score with a single model that also uses leaf features from ten boosted trees."""
    stacking.leaf_scoring_job(_load_features(spark, args), out, _build_learner(args))


def score_stack(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Score with a stacked ensemble of three base learners and a meta-learner."""
    feature_set = _load_features(spark, args)
    meta_learner = _build_learner(args)
    learners = stacking.base_learners(meta_learner)
    stacking.stacking_job(
        feature_set, out, learners, meta_learner, args.folds, keep_models=True
    )


def run(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Run the full pipeline, from tab-separated files to the score file."""
    lines = land_files(args.files, out / "landing")
    scoring.raw_log_job(
        lines, out, _build_learner(args), args.folds, keep_models=True, zone=args.zone
    )


def ablate(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Write a CSV ablation report showing each feature block's contribution."""
    features_folder = Folder(spark, args.features)
    learner = _build_learner(args)
    out.claim(
        features_folder.read(features.BASE_STAGE), job="ablation", learner=learner
    )
    if not out.has("ablation"):
        out.csv("ablation", diagnostics.block_ablation(features_folder, learner))


def fit_delivery(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Save the feature definitions and fold models for score-delivery."""
    fit_delivery_scorer(
        Folder(spark, args.features), out, _build_learner(args), args.folds
    )


def score_delivery(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Score new tab-separated files with saved feature definitions and fold models."""
    delivery_scoring_job(
        Folder(spark, args.scorer), land_files(args.files, out / "landing"), out
    )


def backtest(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Score each day with a model and click rates fitted on the preceding days."""
    backtest_job(
        append(_read_logs(spark, args).values()), out, _build_learner(args), args.zone
    )


def report_training(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Record each fold model's losses after every boosting round."""
    model_reports.training_record_job(
        _load_features(spark, args), out, _build_learner(args), args.folds
    )


def report_importance(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Report gain-based feature importance for the fold models."""
    model_reports.importance_job(
        Folder(spark, args.features), out, _build_learner(args), args.folds
    )


def report_leaves(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """List the leaves of the leaf-encoding trees, with the ROC AUC after each tree."""
    model_reports.leaf_report_job(
        _load_features(spark, args), out, _build_learner(args)
    )


def merge_counts(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Merge logs into stored daily counts per ad. Logs are identified by path."""
    for path, log_df in _read_logs(spark, args).items():
        incremental.merge_daily_counts(log_df, path, out, zone=args.zone)


def merge_dictionary(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Merge logs into a stored category dictionary. Logs are identified by path."""
    for path, log_df in _read_logs(spark, args).items():
        incremental.merge_dictionary(log_df, path, out)


def fit_lookups(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Save the lookups for stream-features."""
    Enricher.fit(append(_read_logs(spark, args).values()), out)


def fit_scorer(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Save the model and lookups for stream-scores."""
    Scorer.fit(
        append(_read_logs(spark, args).values()), out, _build_learner(args), args.zone
    )


def stream_ingest(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Parse tab-separated files as they arrive."""
    jobs.ingest_file_stream(args.files, out, args.every).query.awaitTermination()


def stream_base(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Append incoming impressions to a base table."""
    stream = jobs.base_table_stream(
        _read_log_stream(spark, args), out, args.every, args.zone
    )
    stream.query.awaitTermination()


def stream_rates(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Incrementally update daily counts and historical click rates."""
    stream = jobs.daily_rate_stream(
        _read_log_stream(spark, args), out, args.every, args.zone
    )
    stream.query.awaitTermination()


def stream_exposure(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Incrementally update each ad's impression count and exact reach."""
    jobs.ad_exposure_stream(
        _read_log_stream(spark, args), out, args.every
    ).query.awaitTermination()


def stream_features(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Enrich incoming impressions from saved lookups."""
    fitted_folder = Folder(spark, args.fitted)
    jobs.enrich_stream(
        _read_log_stream(spark, args), fitted_folder, out, args.every
    ).query.awaitTermination()


def stream_scores(spark: SparkSession, args: Namespace, out: Folder) -> None:
    """Score incoming impressions with a saved model."""
    fitted_folder = Folder(spark, args.fitted)
    jobs.score_stream(
        _read_log_stream(spark, args), fitted_folder, out, args.every
    ).query.awaitTermination()


def build_parser() -> ArgumentParser:
    files = _option_parser("files", help="folder of tab-separated files with headers")
    logs = _option_parser(
        "logs", nargs="+", help="Parquet impression logs, in delivery order"
    )
    saved_features = _option_parser("features", help="output folder of build-features")
    arrivals = _option_parser(
        "arrivals", help="folder in which Parquet impression files arrive"
    )
    fitted = _option_parser("fitted", help="output folder of fit-lookups or fit-scorer")
    scorer = _option_parser("scorer", help="output folder of fit-delivery")
    every = _option_parser(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    zone = _option_parser(
        "--zone", default="UTC", help="time zone of day and hour (default: UTC)"
    )
    seeds = _option_parser(
        "--seeds", type=int, nargs="+", default=scoring.FOLD_SEEDS, help="fold seeds"
    )
    feature_options = [saved_features, _stages_option(features.MODEL_STAGES)]
    commands: dict[Command, list[ArgumentParser]] = {
        ingest: [files],
        validate: [files],
        build_features: [logs, _stages_option(features.ALL_STAGES), zone],
        score: [*feature_options, _boosting_options(DEEP_TREES), _folds_option(5)],
        score_holdout: [*feature_options, _boosting_options(STANDARD_TREES)],
        score_seeds: [
            *feature_options,
            _boosting_options(STANDARD_TREES),
            _folds_option(10),
            seeds,
        ],
        score_leaves: [*feature_options, _boosting_options(STANDARD_TREES)],
        score_stack: [
            *feature_options,
            _boosting_options(STANDARD_TREES),
            _folds_option(5),
        ],
        run: [files, _boosting_options(DEEP_TREES), _folds_option(5), zone],
        ablate: [saved_features, _boosting_options(STANDARD_TREES)],
        fit_delivery: [saved_features, _boosting_options(DEEP_TREES), _folds_option(5)],
        score_delivery: [scorer, files],
        backtest: [logs, _boosting_options(STANDARD_TREES), zone],
        report_training: [
            *feature_options,
            _boosting_options(DEEP_TREES),
            _folds_option(5),
        ],
        report_importance: [
            saved_features,
            _boosting_options(DEEP_TREES),
            _folds_option(5),
        ],
        report_leaves: [*feature_options, _boosting_options(LEAF_TREES)],
        merge_counts: [logs, zone],
        merge_dictionary: [logs],
        fit_lookups: [logs],
        fit_scorer: [logs, _boosting_options(SERVING_TREES), zone],
        stream_ingest: [files, every],
        stream_base: [arrivals, every, zone],
        stream_rates: [arrivals, every, zone],
        stream_exposure: [arrivals, every],
        stream_features: [arrivals, fitted, every],
        stream_scores: [arrivals, fitted, every],
    }
    parser = ArgumentParser("clickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in commands.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=options, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument("out", help="output folder")
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    spark = spark or get_or_create_session()
    args.command(spark, args, Folder(spark, args.out))


def _option_parser(name: str, **kwargs: object) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _count(name: str, default: int, help_text: str) -> ArgumentParser:
    return _option_parser(
        name, type=int, default=default, metavar="N", help=f"{help_text} ({default})"
    )


def _folds_option(default: int) -> ArgumentParser:
    return _count("--folds", default, "number of folds")


def _stages_option(default: Sequence[str]) -> ArgumentParser:
    return _option_parser(
        "--stages",
        nargs="+",
        metavar="STAGE",
        choices=features.ALL_STAGES,
        default=default,
        help=f"any of %(choices)s (default: {' '.join(default)})",
    )


def _boosting_options(defaults: Boosting) -> ArgumentParser:
    options = [
        _count("--round-limit", defaults.round_limit, "most trees per model"),
        _count(
            "--patience",
            defaults.patience,
            "trees without a better loss before stopping",
        ),
        _count("--bins", defaults.bins, "most ranges into which a tree cuts a feature"),
        _count("--fit-rows", defaults.fit_rows, "most labelled rows to fit a model on"),
    ]
    parser = ArgumentParser(add_help=False, parents=options)
    parser.set_defaults(trees=defaults)
    return parser


def _build_learner(args: Namespace) -> Boosting:
    param_names = ("round_limit", "patience", "bins", "fit_rows")
    return replace(args.trees, **{name: getattr(args, name) for name in param_names})


def _load_features(spark: SparkSession, args: Namespace) -> FeatureSet:
    return features.load_features(Folder(spark, args.features), args.stages)


def _read_logs(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    paths = [path.rstrip("/") for path in args.logs]
    return {path: spark.read.schema(IMPRESSION_SCHEMA).parquet(path) for path in paths}


def _read_log_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_log(spark, args.arrivals)
