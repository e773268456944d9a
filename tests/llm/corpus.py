"""Small test corpora. All texts, insults and corrupted data are synthetic."""

import random

from courtform.runtime import create_small_df

SYLLABLES = "ba ke ri to mu sel an dor vi qua en ost ül ça".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "nul\x00 byte\x1f and\xa0no-break space\x85",
    "İstanbul ΣΑΣ J̌ é é ́ ß ﬁ",
    "漢字とかな 🧬🏀 �",
    "▁marks▁ ▁▁ <s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b it's 'LL 1234.5",
]
# Column names that the operators also use for output or intermediate columns.
CONFLICTING_COLUMNS = "score predicted spans kept found copy row part before salt shard slot terms place number run batch".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(spark, texts, ids=None):
    """Build a documents DataFrame with a few partitions and all ``CONFLICTING_COLUMNS`` set to 'theirs'."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    df = create_small_df(spark, rows, "doc_id long, text string")
    return df.selectExpr("*", *(f"'theirs' AS {name}" for name in CONFLICTING_COLUMNS))
