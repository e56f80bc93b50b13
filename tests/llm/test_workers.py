"""Test that a Python worker caches an expensive object only while consecutive tasks use it."""

from __future__ import annotations

import weakref

from tripyard.llm.workers import cached_in_worker, run_task


class Model:
    def __init__(self, name: str) -> None:
        self.name = name


def get_task_model_ref(name: str) -> weakref.ref[Model]:
    [model] = run_task(lambda _: [cached_in_worker(Model, name)], iter(()))
    return weakref.ref(model)


def test_consecutive_tasks_reuse_cached_object():
    first_ref = get_task_model_ref("a")
    second_ref = get_task_model_ref("a")
    assert first_ref() is second_ref() is not None


def test_unrelated_task_evicts_cached_object():
    model_ref = get_task_model_ref("a")
    assert list(run_task(iter, iter([1, 2]))) == [1, 2]
    assert model_ref() is None


def test_different_cache_key_replaces_cached_object():
    first_ref = get_task_model_ref("a")
    second_ref = get_task_model_ref("b")
    assert first_ref() is None and second_ref().name == "b"
