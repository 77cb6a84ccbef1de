"""Brute-force reference for periodic run detection: checks every period at every word."""

import hashlib
import re
from fractions import Fraction

import numpy as np


def reference_runs(
    text: str | None, min_words: int = 24, min_repeats: int = 3
) -> tuple[list, str]:
    """Return each run's (start, length, period) and the text with repetitions removed."""
    words = re.findall(r"[^ \t-\r]+", text or "")
    word_to_id = {word: word_id for word_id, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (word_ids[period:] == word_ids[:-period]).tobytes()
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(rb"(?<!\x01)\x01{%d,}" % min_matches, match_mask):
            run_words = words[match.start() : match.end() + period]
            if not any(
                run_words[shorter_period:] == run_words[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((match.start(), len(run_words), period))
    dropped_positions = {
        start + offset
        for start, length, period in runs
        for offset in range(period, length)
    }
    cleaned_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return sorted(runs, key=lambda run: (run[0], run[2])), cleaned_text


def reference_run_summary(text: str | None) -> tuple:
    """Return the run count, the top run and its exponent, and digests of the runs and cleaned text."""
    runs, cleaned_text = reference_runs(text)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(value.encode()).hexdigest()
        for value in (serialized_runs, cleaned_text)
    )
    return len(runs), *top_run_stats, *digests
