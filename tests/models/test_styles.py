"""Tests for player similarity and play style clustering against brute-force distances."""

import numpy as np
import pytest

from skillboard.models.styles import PROFILE_COLUMNS
from skillboard.queries import tournaments
from skillboard.queries.catalog import load_reference_sql
from tests.support.compare import assert_same_rows
from tests.support.database import Database


def load_profiles(data_dir: str) -> dict[str, np.ndarray]:
    rows = Database(data_dir).rows(
        f"""SELECT nickname, {", ".join(PROFILE_COLUMNS)} FROM ({load_reference_sql("player_percentiles")})
            WHERE periodo = 202503"""
    )
    return {name: np.array(profile) for name, *profile in rows}


def test_similar_players_returns_five_nearest_neighbours(spark, data_dir):
    profiles = load_profiles(data_dir)
    actual = tournaments.similar_players(spark, data_dir).collect()
    profile_matrix = np.array([*profiles.values()])
    expected = [
        (name, rank, float(distance))
        for name, profile in profiles.items()
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(profile_matrix - profile, axis=1))[:6]
        )
        if rank > 0
    ]
    assert_same_rows(
        [(row.nickname, row.neighbour_no, row.distance) for row in actual], expected
    )
    for name, _, neighbour, distance in actual:
        assert neighbour != name
        assert distance == pytest.approx(
            np.linalg.norm(profiles[name] - profiles[neighbour])
        )


def test_four_clusters_explain_most_of_the_variance(spark, larger_sample_dir):
    players = tournaments.play_style_clusters(spark, larger_sample_dir).collect()
    expected = [
        (name, *profile.tolist())
        for name, profile in load_profiles(larger_sample_dir).items()
    ]
    assert_same_rows([row[:5] for row in players], expected)

    profiles = np.array([row[1:5] for row in players])
    labels = np.array([row.style_no - 1 for row in players])
    cluster_sizes = np.bincount(labels).tolist()
    assert len(cluster_sizes) == 4 and cluster_sizes == sorted(
        cluster_sizes, reverse=True
    )

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(players)), labels]
    assert [row.centre_distance for row in players] == pytest.approx(
        assigned_distances, abs=1e-10
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.45 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )
