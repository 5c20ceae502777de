"""What one task does to write raw objects."""

import pandas as pd

from skyloom.sources import raw_store


def test_a_task_makes_each_folder_once_and_writes_in_its_own(monkeypatch, tmp_path):
    real, base = raw_store._filesystem(str(tmp_path))
    made = []

    class Counted:
        def __getattr__(self, name):
            return getattr(real, name)

        def create_dir(self, path, recursive):
            made.append(path)
            real.create_dir(path, recursive=recursive)

    monkeypatch.setattr(raw_store, "_filesystem", lambda root: (Counted(), base))
    keys = [f"historical/dt=2024-06-0{day}/oslo_0{hour}.json" for day in (1, 2) for hour in range(5)]
    objects = pd.DataFrame({"path": keys, "body": keys, "seconds": [1.5] * len(keys)})
    for _ in range(2):
        done = pd.concat(raw_store._writer(base, "_writing-x", False)([objects[:3], objects[3:]]))
        assert done["stored"].all() and all((tmp_path / k).read_text() == k for k in keys)
    own = [path for path in made if "_writing-x/" in path]
    assert len(made) == 6 and len(set(own)) == 2
