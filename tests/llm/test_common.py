"""Remembered answers stay within their bounds."""

from shelfcast.llm.common import Memo


def test_memory_is_bounded_by_characters_and_long_arguments_are_not_kept():
    memo = Memo(str.upper, limit=1000, longest=10)
    assert [memo[f"{i:09}a"] for i in range(500)] == [f"{i:09}A" for i in range(500)]
    assert 8 < len(memo) <= 1000 // 18 + 1
    memo.clear()
    assert memo["x" * 11] == "X" * 11 and not memo
