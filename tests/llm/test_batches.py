import weakref

import numpy as np

from cardtrail.llm.support import batches


def test_cached_value_is_reused_within_stage_and_evicted_in_next_stage(monkeypatch):
    def get_cached_table():
        return batches.get_or_build_for_stage("table", lambda: np.zeros(3))

    monkeypatch.setattr(batches, "_stage", lambda: 1)
    table_ref = weakref.ref(get_cached_table())
    batches.release_memory()
    assert get_cached_table() is table_ref()

    monkeypatch.setattr(batches, "_stage", lambda: 2)
    batches.release_memory()
    assert table_ref() is None
