import numpy as np
import pandas as pd
import pytest
from scoreloom.plans.geometry.points import density_clusters
from scoreloom.plans.sensors import clustering, ensembles, structure
from tests import brute
from tests.tables import assert_frames_equivalent, read, summary, to_pandas


@pytest.fixture(scope="module")
def windows(data):
    return brute.load_valid_windows(data)[0]


@pytest.fixture(scope="module")
def vectors(data):
    return brute.load_valid_windows(data)[1]


@pytest.fixture(scope="module")
def scores(vectors):
    return brute.compute_pca(vectors)[0]


def test_scaler_is_fit_on_training_split(spark, data, windows, vectors):
    scaled = brute.standardise(vectors, vectors[windows.split_name == "train"])
    expected = windows[["window_id", "split_name"]].assign(scaled=list(scaled))
    assert_frames_equivalent(structure.sensor_standard_scale(spark, data), expected)


def test_correlation_matrix(spark, data, vectors):
    a, b = np.triu_indices(vectors.shape[1], 1)
    r = pd.DataFrame(vectors).corr().to_numpy()[a, b]
    expected = pd.DataFrame(
        {"position_a": a, "position_b": b, "n_windows": len(vectors), "r": r}
    )
    assert_frames_equivalent(
        structure.sensor_correlation_matrix(spark, data),
        expected,
        ["position_a", "position_b"],
    )


def test_principal_components(spark, data, windows, vectors):
    scores, variances = brute.compute_pca(vectors)
    explained_variance = variances[: scores.shape[1]]
    ratios = variances[: scores.shape[1]] / variances.sum()
    table = {
        "component": np.arange(len(explained_variance)) + 1,
        "variance": explained_variance,
        "variance_share": ratios,
    }
    table["cumulative_share"] = ratios.cumsum()
    assert_frames_equivalent(
        structure.sensor_pca_variance(spark, data), pd.DataFrame(table)
    )
    expected = windows[["window_id", "activity"]].assign(scores=list(scores))
    assert_frames_equivalent(
        structure.sensor_pca_projection(spark, data), expected, atol=1e-8
    )


def test_component_scatter(spark, data, windows, scores):
    pc1_bins, pc2_bins = (
        np.minimum(50 * (scores - scores.min(axis=0)) / np.ptp(scores, axis=0), 49)
        .astype(int)
        .T[:2]
    )
    cells = pd.DataFrame(
        {
            "bin_first": pc1_bins,
            "bin_second": pc2_bins,
            "activity": windows.activity.fillna(0),
        }
    )
    expected = cells.value_counts().reset_index(name="n_points")
    assert_frames_equivalent(
        structure.sensor_component_scatter(spark, data), expected, list(cells)
    )


def test_kmeans_elbow(spark, data, scores):
    elbow = to_pandas(clustering.kmeans_elbow(spark, data))
    assert elbow[["k", "n_windows", "n_components"]].to_numpy().tolist() == [
        [k, *scores.shape] for k in range(1, 7)
    ]
    assert elbow.inertia[0] == pytest.approx(np.square(scores).sum())
    assert elbow.inertia.is_monotonic_decreasing
    assert elbow.inertia.tolist() == pytest.approx(
        [brute.kmeans_inertia(scores, k) for k in elbow.k], rel=0.02
    )


@pytest.mark.parametrize("windows_per_group", [None, 10])
def test_clustering_inertia_is_close_to_single_machine_reference(
    spark, data, windows, scores, tmp_path, windows_per_group
):
    n_groups = windows_per_group and len(windows) // windows_per_group
    result = to_pandas(
        clustering.sensor_activity_clustering(spark, data, tmp_path, n_groups)
    ).sort_values("window_id")
    assert_frames_equivalent(
        result[["window_id", "activity"]], windows[["window_id", "activity"]]
    )
    assert (
        result.kmeans_cluster.unique().tolist()
        == result.ward_cluster.unique().tolist()
        == list(range(6))
    )
    assert brute.within_cluster_sum_of_squares(
        scores, result.kmeans_cluster
    ) <= 1.02 * brute.kmeans_inertia(scores, 6)
    reference_inertia = brute.within_cluster_sum_of_squares(
        scores, brute.ward_labels(scores, 6)
    )
    assert (
        brute.within_cluster_sum_of_squares(scores, result.ward_cluster)
        <= 1.1 * reference_inertia
    )

    assert summary(tmp_path)["components"] == scores.shape[1]
    assert summary(tmp_path, "windows")["broken_vector"] == len(
        read(data, "sensor_windows")
    ) - len(windows)
    assert pd.read_parquet(tmp_path / "agreement").adjusted_rand_index.between(
        0.2, 1
    ).tolist() == [True, True]
    assert (
        pd.read_parquet(tmp_path / "concentration").share.between(1 / 6, 1).sum() == 12
    )
    totals = (
        pd.read_parquet(tmp_path / "activity_by_cluster").groupby("kind").n_rows.sum()
    )
    assert totals.tolist() == [windows.activity.between(1, 6).sum()] * 4


def test_truncated_feature_line_is_quarantined_and_counted(
    spark, windows, vectors, tmp_path
):
    lines = [" ".join(map(str, vector)) for vector in vectors[:20]]
    lines[3] = "0.5 0.25"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x_train.txt").write_text("\n".join(lines))
    (tmp_path / "in" / "y_train.txt").write_text("1\n2\n" * 10)
    clusters = clustering.sensor_activity_clustering(
        spark, {"sensor_windows": tmp_path / "in"}, tmp_path / "out"
    )
    report = summary(tmp_path / "out", "windows")
    rejected = pd.read_parquet(tmp_path / "out/rejected/sensor_windows")
    assert (clusters.count(), report["rejected_windows"], report["rejected_lines"]) == (
        19,
        1,
        2,
    )
    assert sorted(zip(rejected.file_name, rejected.line_no, rejected.reason)) == [
        ("x_train.txt", 4, "not 561 finite numbers"),
        ("y_train.txt", 4, "its partner line is unreadable"),
    ]


def test_embedding_preserves_neighbours_and_clusters_match_dbscan(
    spark, data, windows, scores
):
    embedding = to_pandas(clustering.sensor_density_map(spark, data)).sort_values(
        "window_id", ignore_index=True
    )
    coords = embedding[["x1", "x2"]].to_numpy()
    expected = brute.dbscan(windows.window_id.to_numpy(), coords, 5, 10).rename(
        columns={"point_id": "window_id"}
    )
    assert_frames_equivalent(embedding[expected.columns], expected)
    assert (
        embedding.cluster_size.tolist()
        == embedding.groupby("cluster_id").role.transform("size").tolist()
    )
    assert embedding.cluster_id.nunique() > 1

    nearest = [np.argsort(np.square(scores - row).sum(axis=1))[1] for row in scores]
    neighbour_dist, baseline_dist = (
        np.linalg.norm(coords - other, axis=1)
        for other in (coords[nearest], coords[::-1])
    )
    assert np.median(neighbour_dist) < np.median(baseline_dist) / 5


def test_bagged_trees_and_svms_classify_activities(spark, data, windows, tmp_path):
    result = to_pandas(ensembles.multiclass_bagging(spark, data, tmp_path))
    labelled = windows.dropna(subset="activity")
    classes = sorted(labelled.activity[labelled.split_name == "train"].unique())
    assert summary(tmp_path)["classes"] == classes
    for name, min_accuracy in (("tree", 0.8), ("svm", 0.85)):
        preds = result[result.base_model == name]
        probs = np.stack(preds.probabilities)
        assert_frames_equivalent(
            preds[["window_id", "activity"]],
            labelled[labelled.split_name == "test"][["window_id", "activity"]],
        )
        assert (
            np.allclose(probs.sum(axis=1), 1)
            and (preds.predicted == np.take(classes, probs.argmax(axis=1))).all()
        )
        assert summary(tmp_path)["accuracy"][name] == pytest.approx(
            (preds.predicted == preds.activity).mean()
        )
        assert summary(tmp_path)["accuracy"][name] >= min_accuracy
    assert np.allclose(probs * 10, np.rint(probs * 10))


def test_density_clusters(spark, data, tmp_path):
    points = read(data, "map_points").dropna()
    expected = brute.dbscan(
        points.point_id.to_numpy(), points[["x1", "x2"]].to_numpy(), 5, 10
    )
    assert_frames_equivalent(density_clusters(spark, data, tmp_path), expected)
    sizes = pd.read_parquet(tmp_path / "cluster_sizes").set_index("cluster_id").n_points
    assert sizes.to_dict() == expected.cluster_id.value_counts().to_dict()
