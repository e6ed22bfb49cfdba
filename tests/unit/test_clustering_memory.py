import tracemalloc

import numpy as np

from scoreloom.models.clustering.kmeans import NearestCenter, squared_distances
from scoreloom.models.clustering.layout import LandmarkMap

RNG = np.random.default_rng(0)
VECTORS = RNG.normal(size=(3000, 5))
CENTERS = RNG.normal(size=(500, 5))
DISTANCE_MATRIX_BYTES = 8 * len(VECTORS) * len(CENTERS)


def measure_peak_memory(function):
    tracemalloc.start()
    try:
        return function(VECTORS), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_landmark_projection_does_not_materialize_full_distance_matrix():
    layout = LandmarkMap(
        CENTERS, 10 * CENTERS[:, :2], perplexity=10.0, zoom=1.0, stray_distance=2.0
    )
    coords, peak_bytes = measure_peak_memory(layout.place)
    assert peak_bytes < DISTANCE_MATRIX_BYTES / 2
    np.testing.assert_allclose(
        coords[::100],
        [layout.place(vector[None])[0] for vector in VECTORS[::100]],
        atol=1e-6,
    )


def test_nearest_center_does_not_materialize_full_distance_matrix():
    labels, peak_bytes = measure_peak_memory(
        NearestCenter(CENTERS, np.arange(len(CENTERS)) % 7).nearest_labels
    )
    assert peak_bytes < DISTANCE_MATRIX_BYTES / 2
    np.testing.assert_array_equal(
        labels, squared_distances(VECTORS, CENTERS).argmin(axis=1) % 7
    )
