"""Tests for the staged pipeline on a small synthetic dataset: outputs, validation and recovery."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from flockmap.__main__ import main
from flockmap.plans import results as out
from flockmap.plans.config import load_config, parse_config
from flockmap.plans.scoring import StudyModels
from flockmap.sources.exports import read_csv, schema_ddl, write_csv
from flockmap.sources.models import ModelNotFound
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    generate_blobs,
    to_sorted_pandas,
    create_features_df,
    is_same_clustering,
)

FEATURES = ["a", "b (mg.)", "c", "d"]
POINTS, GROUPS = generate_blobs(240, 4, spread=20.0)


def make_small_config(root, **overrides):
    sections = {
        "data": {
            "input_file": f"{root}/upload.csv",
            "id_col": "name",
            "outcome_col": "group",
        },
        "preprocessing": {
            "scaling": "standard",
            "imputation_method": "knn",
            "missing_threshold": 0.3,
        },
        "umap": {"n_neighbors": [10, 20], "learning_rate": [1.0], "spread": [1.0]},
        "gmm": {"n_components_range": [2, 3, 4], "covariance_types": ["full", "diag"]},
        "output": {"results_dir": f"{root}/results"},
    }
    return {
        name: section | overrides.get(name, {}) for name, section in sections.items()
    }


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the analysis through the CLI and return its root directory."""
    root = tmp_path_factory.mktemp("analysis")
    input_pdf = pd.DataFrame(POINTS, columns=FEATURES).assign(
        group=GROUPS, sparse=np.nan, note="text"
    )
    input_pdf.insert(
        0, "name", [f' "s{row // 2}", ' if row % 7 else None for row in range(240)]
    )
    input_pdf.loc[::20, "c"], input_pdf.loc[:9, "sparse"] = np.nan, 1.0
    pd.concat([input_pdf, input_pdf[:5]]).to_csv(root / "upload.csv", index=False)
    (root / "config.json").write_text(json.dumps(make_small_config(root)))
    main(["--config", str(root / "config.json")])
    return root


@pytest.fixture
def copied(finished, tmp_path):
    """Return a config that points to a per-test copy of the completed results."""
    shutil.copytree(finished / "results", tmp_path / "results")
    return make_small_config(
        finished, output={"results_dir": str(tmp_path / "results")}
    )


def test_saved_models_score_new_samples(spark, finished):
    models = StudyModels.load(spark, f"{finished}/results/{out.MODELS}")
    new_points = POINTS[:60] + 0.3
    new_points[::5, 0] = np.inf
    df = create_features_df(spark, new_points)[0].toDF("arrival", *FEATURES)
    scored = to_sorted_pandas(models.score(df, "arrival"))
    assert (
        is_same_clustering(scored.cluster, GROUPS[:60])
        and (scored.probability > 0.99).all()
    )
    with pytest.raises(ValueError, match="lacks the needed columns: d"):
        models.score(df.drop("d"), "arrival")


def test_loading_missing_models_raises(spark, folder):
    with pytest.raises(ModelNotFound):
        StudyModels.load(spark, folder)


@pytest.mark.parametrize("section", ["data", "preprocessing", "umap", "gmm"])
def test_missing_required_config_section_raises(section):
    with pytest.raises(ValueError, match=f"lacks these sections: {section}"):
        parse_config({**make_small_config("here"), section: None})


def test_empty_ranges_fall_back_to_default_grid():
    empty_ranges = {"n_neighbors": [], "learning_rate": None, "spread": []}
    assert (
        len(
            parse_config(
                make_small_config("here", umap=empty_ranges)
            ).embedding_grid.trials()
        )
        == 192
    )


def test_example_config_is_valid(spark):
    pytest.importorskip("yaml")
    config = load_config(
        spark, str(Path(__file__).parents[1] / "examples" / "analysis.yaml")
    )
    assert config.preprocessing.exclude_cols == ("site", "remark")


def test_csv_round_trip_preserves_numbers_and_strings(spark, folder):
    strings = [' a "b", c ', "two\nlines", "back\\slash", "#🧪", None]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 2e23, None]
    df = spark.createDataFrame(
        zip(range(2**62, 2**62 + 5), numbers, strings), ["id", "x", "text"]
    )
    write_csv(df.limit(1), f"{folder}/export")
    write_csv(df, f"{folder}/export")
    assert_same_rows(
        read_csv(spark, f"{folder}/export", schema_ddl(df), free_text=True), df
    )


def test_export_overwrite_is_atomic_and_preserves_unrelated_files(spark, tmp_path):
    def read_columns_and_count():
        current_df = spark.read.csv(f"{tmp_path}/current", header=True)
        all_files_df = spark.read.csv(
            str(tmp_path), header=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        assert_same_rows(current_df, all_files_df)
        return current_df.columns, current_df.count()

    (tmp_path / "notes.txt").write_text("kept")
    write_csv(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="cut off"):
        write_csv(
            spark.range(1).selectExpr("string(raise_error('cut off')) AS id"),
            str(tmp_path),
        )
    assert read_columns_and_count() == (["id"], 3)
    write_csv(spark.range(5).toDF("other"), str(tmp_path))
    assert read_columns_and_count() == (["other"], 5)
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_write_csv_does_not_overwrite_non_export_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError, match="not an export"):
        write_csv(spark.range(3), str(tmp_path))
