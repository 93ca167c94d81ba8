import numpy as np

from plantwatch.llm.textbytes import BLOCK, shingle_set, words


def split(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return [bytes(data[s:e]).decode() for _, s, e in zip(*words(data))]


def test_words_end_at_punctuation_and_spaces_of_any_script():
    assert split("\u201cOne\u201d\u2014two\u00a0t\u00eate, \u0434\u0430\u2026 \u00abtrois\u00bb") == [
        "One", "two", "t\u00eate", "\u0434\u0430", "trois"]
    assert split("東京は、晴れ。abc漢字 서울") == [*"東京は晴れ", "abc", "漢", "字", "서울"]
    assert split("𠀀𠀁") == ["𠀀", "𠀁"] and split("") == []


def test_long_text_without_blanks_is_split_between_characters():
    text = "漢字仮名" * (BLOCK // 8)
    assert split(text) == list(text)


def test_near_copies_without_blanks_share_most_shingles():
    text = "".join(chr(0x4E00 + 7 * i) for i in range(200))
    a, b = (shingle_set(np.frombuffer(t.encode(), np.uint8), 5) for t in (text, text.replace(text[90], "。")))
    assert len(np.intersect1d(a, b)) > 0.9 * len(a)
