import operator
import os
import socket
from unittest.mock import Mock

import pytest

from scoreloom.operators import passes
from scoreloom.operators.passes import RepeatedPass
from scoreloom.runtime import ship_package


@pytest.fixture
def numbers(spark):
    ship_package(spark)
    return spark.sparkContext.parallelize(range(2), 3)


def test_repeated_pass_reduces_each_call_in_task_order(spark, numbers, monkeypatch):
    monkeypatch.setattr(passes, "one_pass", Mock(side_effect=AssertionError))
    repeated_pass = RepeatedPass(spark.sparkContext)
    for factor in (1, 5):
        assert repeated_pass(numbers, 3, lambda x: [x * factor], operator.add) == [
            0,
            factor,
        ]


def test_falls_back_to_regular_pass_on_large_closure_or_missing_result(
    spark, numbers, monkeypatch
):
    repeated_pass = RepeatedPass(spark.sparkContext)
    large_payload = os.urandom(200_000)
    assert (
        repeated_pass(numbers, 3, lambda x: x + len(large_payload), operator.add)
        == 400_001
    )
    monkeypatch.setattr(
        repeated_pass, "_ask", lambda *_: {(2, 0): [], (2, 1): [7], (1, 2): [7]}
    )
    assert repeated_pass(numbers, 3, lambda x: x, operator.add) == 1


@pytest.mark.skipif(
    not hasattr(socket, "TCP_QUICKACK"), reason="only Linux has the setting"
)
def test_executor_connection_only_matches_connected_tcp_sockets(monkeypatch):
    local_socket, peer_socket = socket.socketpair()
    with local_socket, peer_socket, socket.socket() as unconnected_socket:
        monkeypatch.setattr(
            passes,
            "_FIRST_DESCRIPTORS",
            [0, local_socket.fileno(), unconnected_socket.fileno(), 9999],
        )
        assert passes._executor_connection.__wrapped__() is None
        assert (
            local_socket.send(b"still open") and peer_socket.recv(10) == b"still open"
        )
