from types import SimpleNamespace

from listsync.llm import memory


def test_only_what_the_current_task_uses_is_kept(monkeypatch):
    made, task = [], SimpleNamespace(number=1)
    monkeypatch.setattr(memory, "_kept", {})
    monkeypatch.setattr(memory, "TaskContext", SimpleNamespace(
        get=lambda: SimpleNamespace(taskAttemptId=lambda: task.number)))

    @memory.kept_in_worker
    def words(name):
        made.append(name)
        return [name]

    first = words("a")
    words("b")
    assert words("a") is first and made == ["a", "b"]  # both are used in one task
    task.number = 2
    assert words("a") is first
    words("c")  # makes room: "b" isn't used in this task
    assert words("a") is first and made == ["a", "b", "c"]
    words("b")
    assert made == ["a", "b", "c", "b"]
