"""Small corpora made up for the tests, with the odd rows jobs must survive."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """n invented words in lines of about a dozen."""
    words = []
    for i in range(n):
        word = "".join(rng.choice(["ka", "lo", "Mi", "né", "tu", "ßa", "r"]) for _ in range(1 + rng.randrange(vocabulary) % 4))
        words.append(word + ("\n" if i % 12 == 11 else " "))
    return "".join(words)


def corpus(seed: int = 1, n: int = 40) -> list[tuple]:
    """Texts with exact and near copies, shared passages and lines, and nulls,
    empty texts, white space only, repeated rows and a very long word."""
    rng = random.Random(seed)
    shared = prose(rng, 60)
    line = "This very common line stands in many of the made-up texts"
    texts = []
    for i in range(n):
        text = prose(rng, rng.randrange(1, 200))
        if i % 4 == 1:
            text += shared + prose(rng, 20)
        if i % 3 == 0:
            text += f"\n  {line.upper() if i % 2 else line}\t\n" + prose(rng, 9) + f"\n{line}"
        if i % 5 == 4:
            words = texts[i - 1].split(" ")
            words[len(words) // 2] = "changed"
            text = " ".join(words)
        if i % 7 == 6:
            text = texts[i - 3]
        texts.append(text)
    texts += [None, "", " \n\t ", "\n\n", "one", "four words only here", "x" * 3000 + " end", "e▁e <|endoftext|> \U0001f600\x00\r\n \x0b", shared, None]
    rows = [(i * 3 % 101, text, ["en", "fr", None][i % 3], f"src{i % 2}", None) for i, text in enumerate(texts)]
    return [*rows, rows[2], rows[5]]
