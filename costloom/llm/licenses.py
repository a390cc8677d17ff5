"""License detection using conditional compression.

Candidate blocks are taken from the text around license keywords. Each block is compressed without
a dictionary and with each template as a raw Zstandard dictionary; the bytes saved estimate how much
of the template it contains. The top-scoring templates are then verified by word-level alignment.
Words are hashed to eight bytes before compression, so even a match of two short words is
detectable, and case, punctuation, comment markers and line breaks are ignored.

A finding is ``exact`` if only the template's replaceable and optional parts differ. Any other
difference, or a restriction in a nearby sentence, makes it ``modified``. A license name after a
negation is ``negated``, and a match inside another license's text is ``quoted``.

Long licenses, such as the GPL, are compared in full, starting from their opening. If the opening is
missing, they are also located by compression, using larger blocks.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from costloom.llm.arrays import as_bytes
from costloom.llm.license_templates import (
    LICENSE_KEYWORD_PATTERN,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    Template,
)
from costloom.llm.steps import (
    BATCH_BYTES,
    apply_text_udf,
    restore_input_columns,
    nest_input_columns,
)

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_CUE_MARGIN = 300
# Minimum savings to qualify for alignment, as a fraction of the template's savings on its own text.
_MIN_GAIN = 0.4

# Adding or removing any of these words changes the license's identity or meaning.
_DECISIVE = frozenset(
    {"not", "no", "non", "never", "noncommercial", "lesser", "library", "affero"}
)
_VERSION_MARKS = ("version", "v")

_MOST_REPLACING_WORDS = 12
# An opening followed by fewer matching words is only a title and is treated as a license name.
_MIN_BODY_WORDS = 10
# Number of leading words that must match to detect an appendix.
_HEADING_WORDS = 5

# Phrases that add restrictions to a license.
_RESTRICTION = re.compile(
    r"(?i)\b(?:prohibited|forbidden|not\s+(?:permitted|allowed)|(?:may|must|shall)\s+not"
    r"|(?:non-?commercial|personal|research|academic|educational)\s+(?:use|purposes)"
    r"|shall\s+be\s+used\s+for|additional\s+(?:terms|restrictions?)|commons\s+clause)\b"
    r"(?!.*except\s+in\s+compliance)"
)
# A negation up to a few words before a license name, in the same clause.
_NEGATION = re.compile(
    r"(?i)(?:\b(?:not|never|neither|nor|no\s+longer|instead\s+of|rather\s+than|unlike)|n['’]t)"
    r"(?:[^\w.,;!?]+(?!but\b|except\b|only\b)\w+){0,7}[^\w.,;!?]+\Z"
)
_SENTENCE_BREAK = re.compile(r"[.!?](?:\s|\Z)")
_SPDX_ID = r"[A-Za-z0-9](?:[\w.:-]*[A-Za-z0-9])?\+?"
_SPDX_OPERATORS = ("AND", "OR", "WITH")
_SPDX_EXPRESSION = re.compile(
    rf"(?i)[ \t:]+([( ]*{_SPDX_ID}(?: *\))*(?: +(?:AND|OR|WITH) [( ]*{_SPDX_ID}(?: *\))*)*)"
)

_TEXTS = pa.list_(pa.string())
_FINDING = pa.struct(
    [
        *((name, pa.string()) for name in ("license", "kind", "status")),
        *(
            (name, pa.int64())
            for name in ("start", "stop", "saved_bytes", "matched_words")
        ),
        *((name, _TEXTS) for name in ("missing", "added")),
    ]
)
_VERDICT = pa.struct(
    {
        "license": pa.string(),
        "licenses": _TEXTS,
        "modified": _TEXTS,
        "findings": pa.list_(_FINDING),
    }
)


class _Slot(NamedTuple):
    """A template position. If ``word`` is None, it matches any word not in ``_DECISIVE``."""

    word: str | None
    is_fixed: bool


class _Alignment(NamedTuple):
    """The span of words that a template matches in a block, and the word-level differences."""

    begin: int
    end: int
    missing: list[str]
    added: list[str]
    changes_sense: bool


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    cues: str = LICENSE_KEYWORD_PATTERN,
    max_difference: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Scan each document's full text and add license columns, without a shuffle.

    ``findings`` lists all matches in order. Each has a ``license`` (the SPDX expression for a tag),
    ``kind``, ``status``, zero-based character offsets ``start`` and ``stop`` (exclusive),
    ``saved_bytes``, ``matched_words``, and the ``missing`` and ``added`` words. A match is rejected
    if it differs by more than the ``max_difference`` fraction of the template, or in a version or
    negation. When matches overlap, the most complete one is kept. A long license that starts with
    its opening is always reported with kind ``text``, even if heavily modified or truncated. An
    ``opening`` without a body is treated as a name.

    ``modified`` lists the licenses with a modified finding, and ``licenses`` lists all others with
    an exact finding. ``license`` is the primary one of those, preferring a tag, then the longest
    match, then the earliest. "All rights reserved" is used only if no other license is stated.

    Null and empty texts have no findings. Rows are scanned independently, so duplicates are kept
    and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    verdict_col = apply_text_udf(
        lambda texts: _LicenseScanner(templates, cues, max_difference).scan(texts),
        "text",
        from_arrow_type(_VERDICT).simpleString(),
        BATCH_BYTES,
    )
    scanned_df = nest_input_columns(docs, text=text_col).withColumn(
        "verdict", verdict_col
    )
    return restore_input_columns(scanned_df.select("row", "verdict.*"), *_VERDICT.names)


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").replace("ledgment", "ledgement")


def _words(text: str) -> list[str]:
    return list(map(_normalize_word, _WORD.findall(text)))


def _parse_slots(template_text: str) -> Iterator[_Slot]:
    for part in re.split(r"(<[^>]*>|\[[^\]]*\])", template_text):
        if part.startswith("<"):
            yield from [_Slot(None, False)] * _MOST_REPLACING_WORDS
        else:
            yield from (_Slot(word, not part.startswith("[")) for word in _words(part))


def _get_fixed_words(slots: list[_Slot]) -> list[str]:
    return [slot.word for slot in slots if slot.is_fixed]


def _hash_words(words: Sequence[str]) -> bytes:
    return b"".join(xxhash.xxh3_64_digest(word.encode()) for word in words)


def _build_compressor(dict_bytes: bytes | None = None) -> zstandard.ZstdCompressor:
    dictionary = dict_bytes and zstandard.ZstdCompressionDict(
        dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=7, dict_data=dictionary, write_content_size=False
    )


class _LongLicenseText:
    """The parsed full text of a long license and its dictionary compressor."""

    def __init__(self, opening: Template) -> None:
        self.opening = opening
        self.opening_words = len(_words(opening.wording))
        self.terms, *self.appendices = (
            list(_parse_slots(section)) for section in opening.sections
        )
        self.fixed = _get_fixed_words(self.terms)
        self.uses = Counter(self.fixed)
        slots = sum(self.appendices, self.terms)
        # A match beyond this limit would have more added words than the entire license contains.
        self.reach = 2 * len(slots)
        self.plain = _build_compressor()
        self.compressor = _build_compressor(_hash_words(_get_fixed_words(slots)))
        self.own_saving = self.saving(self.fixed)

    def saving(self, words: Sequence[str]) -> int:
        block = _hash_words(words)
        return len(self.plain.compress(block)) - len(self.compressor.compress(block))

    def locate(self, words: list[str]) -> int:
        """Find the start index of the terms by aligning backward from the end of the best match."""
        template_words = [slot.word for slot in self.terms if slot.word]
        scores = _compute_lcs_scores(_build_lcs_table(template_words, words))
        end = int((scores - np.minimum.accumulate(scores)).argmax())
        return end - int(
            _compute_lcs_scores(
                _build_lcs_table(template_words[::-1], words[:end][::-1])
            ).argmax()
        )

    def read(self, tokens: Iterable[re.Match]) -> dict:
        """Align the license terms and any appendices present, starting at the first token."""
        tokens = list(islice(tokens, self.reach))
        words = [_normalize_word(token[0]) for token in tokens]
        end, n_matched, missing, added = _align_long(
            self.terms, words, 1, self.opening_words
        )
        slots = self.terms
        for appendix in self.appendices if n_matched > len(missing) else ():
            heading = _get_fixed_words(appendix)[:_HEADING_WORDS]
            stops = range(end + len(heading), len(words) + 1)
            if stop := next(
                (i for i in stops if words[i - len(heading) : i] == heading), None
            ):
                slots, end = slots + appendix, stop
        if slots is not self.terms:
            end, n_matched, missing, added = _align_long(
                slots, words, end, self.opening_words
            )
        return {
            "kind": "text",
            "start": tokens[0].start(),
            "stop": tokens[end - 1].end(),
            "saved_bytes": self.saving(words[:end]),
            "matched_words": n_matched,
            "missing": missing,
            "added": added,
        }


class _LicenseScanner:
    """Matches texts against license templates, using one dictionary compressor per template."""

    def __init__(
        self, templates: Sequence[Template], cues: str, max_difference: float
    ) -> None:
        self.templates = templates
        self.max_difference = max_difference
        self.cues = re.compile(cues, re.IGNORECASE)
        self.slots = [list(_parse_slots(template.wording)) for template in templates]
        self.fixed = list(map(_get_fixed_words, self.slots))
        self.plain = _build_compressor()
        self.compressors = [
            _build_compressor(_hash_words(_words(template.wording)))
            for template in templates
        ]
        self.own_savings = np.array(
            [self._savings(words)[i] for i, words in enumerate(self.fixed)]
        )
        self.stride = 2 * max(len(template.wording) for template in templates)
        self.is_opening = np.array([bool(template.sections) for template in templates])
        self.long_texts = {
            template.sections: _LongLicenseText(template)
            for template in templates
            if template.sections
        }
        self.long_stride = max(
            [self.stride, *(2 * len("".join(sections)) for sections in self.long_texts)]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        has_keyword = pc.match_substring_regex(
            texts, self.cues.pattern, ignore_case=True
        )
        row_indices = pc.indices_nonzero(has_keyword)
        results = [_summarize_findings([])] * len(texts)
        for row_index, text in zip(
            row_indices.to_pylist(), as_bytes(texts.take(row_indices))
        ):
            results[row_index] = _summarize_findings(
                self._in_text(text.decode(errors="replace"))
            )
        return pa.array(results, _VERDICT)

    def _in_text(self, text: str) -> list[dict]:
        findings = self._in_regions(
            text, self._around_cues(text), self.stride, self._confirmed
        )
        openings = [finding for finding in findings if finding["sections"]]
        limits = [*(finding["start"] for finding in openings), len(text)]
        remaining_regions = [(0, limits[0])]
        for opening, limit in zip(openings, limits[1:]):
            long_text = self.long_texts[opening["sections"]]
            full_match = long_text.read(_WORD.finditer(text, opening["start"], limit))
            if (
                full_match["matched_words"]
                >= opening["matched_words"] + _MIN_BODY_WORDS
            ):
                opening.update(full_match)
            remaining_regions.append((opening["stop"], limit))
        untitled_findings = self._in_regions(
            text, remaining_regions, self.long_stride, self._confirmed_long
        )
        return _annotate_findings(
            text,
            sorted(untitled_findings + findings, key=lambda finding: finding["start"]),
        )

    def _around_cues(self, text: str) -> list[list[int]]:
        regions = []
        for match in self.cues.finditer(text):
            if not regions or match.start() - _CUE_MARGIN > regions[-1][1]:
                regions.append([max(0, match.start() - _CUE_MARGIN), None])
            regions[-1][1] = match.end() + _CUE_MARGIN
        return regions

    def _in_regions(
        self, text: str, regions: list, stride: int, matcher: Callable
    ) -> list[dict]:
        """Return the best non-overlapping findings in text order.

        Regions are split into overlapping blocks so that every match fits within one block.
        """
        candidates = [
            finding
            for start, stop in regions
            for offset in range(start, max(stop - stride, start + 1), stride)
            for finding in self._in_block(
                text, offset, min(offset + 2 * stride, stop), matcher
            )
        ]
        is_covered = np.zeros(len(text), bool)
        selected = []
        for finding in sorted(candidates, key=_score_finding, reverse=True):
            if not is_covered[finding["start"] : finding["stop"]].any():
                is_covered[finding["start"] : finding["stop"]] = True
                selected.append(finding)
        return sorted(selected, key=lambda finding: finding["start"])

    def _in_block(
        self, text: str, start: int, stop: int, matcher: Callable
    ) -> Iterator[dict]:
        """Yield the best match in a block, then repeat on the tokens before and after it."""
        # Tokenize with a margin so that words are not truncated at the block boundaries.
        context_tokens = _WORD.finditer(
            text, max(0, start - _CUE_MARGIN), stop + _CUE_MARGIN
        )
        pending = [[token for token in context_tokens if start <= token.start() < stop]]
        while pending:
            tokens = pending.pop()
            if not tokens or not self.cues.search(
                text, tokens[0].start(), tokens[-1].end()
            ):
                continue
            if best := max(matcher(tokens), key=_score_finding, default=None):
                yield best
                pending.append(
                    [token for token in tokens if token.end() <= best["start"]]
                )
                pending.append(
                    [token for token in tokens if token.start() >= best["stop"]]
                )

    def _confirmed(self, tokens: list[re.Match]) -> Iterator[dict]:
        """Shortlist templates by compression gain and yield the matches verified by alignment."""
        words = [_normalize_word(token[0]) for token in tokens]
        savings = self._savings(words)
        vocabulary = set(words)
        gains = savings / np.maximum(self.own_savings, 1)
        ranked = np.argsort(-gains, kind="stable")
        # Always check openings: in a long license's large blocks, noise can mask their low savings.
        for index in ranked[((gains >= _MIN_GAIN) | self.is_opening)[ranked]]:
            fixed_words = self.fixed[index]
            max_edits = (
                int(self.max_difference * (len(fixed_words) - 1))
                if len(fixed_words) > 10
                else 0
            )
            if sum(word not in vocabulary for word in fixed_words) > max_edits:
                continue
            match = _align(self.slots[index], words)
            if (
                len(match.missing) + len(match.added) <= max_edits
                and not match.changes_sense
            ):
                yield {
                    **self.templates[index]._asdict(),
                    "start": tokens[match.begin].start(),
                    "stop": tokens[match.end - 1].end(),
                    "saved_bytes": savings[index],
                    "matched_words": len(fixed_words) - len(match.missing),
                    "missing": match.missing,
                    "added": match.added,
                }

    def _confirmed_long(self, tokens: list[re.Match]) -> Iterator[dict]:
        """Yield matches for long licenses that appear in a block without their openings."""
        words = [_normalize_word(token[0]) for token in tokens]
        vocabulary = set(words)
        for long_text in self.long_texts.values():
            max_edits = int(self.max_difference * len(long_text.fixed))
            min_matches, counts = len(long_text.fixed) - max_edits, long_text.uses
            if (
                len(words) < min_matches
                or sum(counts[word] for word in counts.keys() & vocabulary)
                < min_matches
            ):
                continue
            if long_text.saving(words) < _MIN_GAIN * long_text.own_saving:
                continue
            full_match = long_text.read(tokens[long_text.locate(words) :])
            differences = full_match["missing"] + full_match["added"]
            if len(differences) <= max_edits and _DECISIVE.isdisjoint(differences):
                yield {**long_text.opening._asdict(), **full_match}

    def _savings(self, words: Sequence[str]) -> np.ndarray:
        block = _hash_words(words)
        sizes = [len(compressor.compress(block)) for compressor in self.compressors]
        return len(self.plain.compress(block)) - np.array(sizes)


def _score_finding(finding: dict) -> int:
    return finding["matched_words"] - len(finding["missing"]) - len(finding["added"])


def _annotate_findings(text: str, findings: list[dict]) -> list[dict]:
    """Assign a ``status`` to each finding and parse the SPDX expression after each tag."""
    result, quoted_until, previous_stop = [], 0, 0
    starts = [*(finding["start"] for finding in findings), len(text)]
    for finding in findings:
        start, stop = finding["start"], finding["stop"]
        before = text[max(previous_stop, start - _CUE_MARGIN) : start]
        after = text[stop : min(starts[bisect_left(starts, stop)], stop + _CUE_MARGIN)]
        previous_stop = max(previous_stop, stop)
        if finding["kind"] == "tag":
            expression = _SPDX_EXPRESSION.match(text, stop)
            if not expression or expression[1].count("(") != expression[1].count(")"):
                continue
            normalized = re.sub(
                r"(?i) (and|or|with) ", lambda word: word[0].upper(), expression[1]
            )
            finding.update(license=" ".join(normalized.split()), stop=expression.end())
        elif (
            finding["license"] != ALL_RIGHTS_RESERVED
            and "-NC" not in finding["license"]
        ):
            nearby_sentences = _SENTENCE_BREAK.split(
                " ".join(f"{before}. {after}".split())
            )
            finding["added"] += _words(
                " ".join(filter(_RESTRICTION.search, nearby_sentences))
            )

        if start < quoted_until and finding["kind"] not in ("text", "tag"):
            status = "quoted"
        elif finding["kind"] in ("name", "opening") and _NEGATION.search(before):
            status = "negated"
        else:
            status = "modified" if finding["missing"] or finding["added"] else "exact"
        quoted_until = max(quoted_until, finding["stop"])
        result.append({**finding, "status": status})
    return result


def _summarize_findings(findings: list[dict]) -> dict:
    def get_license_ids(finding: dict) -> set[str]:
        without_exceptions = re.sub(r"WITH \S+", "", finding["license"])
        return set(re.findall(_SPDX_ID, without_exceptions)).difference(_SPDX_OPERATORS)

    def get_priority(finding: dict) -> tuple:
        return (
            finding["license"] != ALL_RIGHTS_RESERVED,
            finding["kind"] == "tag",
            finding["matched_words"],
        )

    modified = {
        finding["license"] for finding in findings if finding["status"] == "modified"
    }
    exact = [
        finding
        for finding in findings
        if finding["status"] == "exact" and not get_license_ids(finding) & modified
    ]
    eligible = [
        finding
        for finding in exact
        if finding["license"] != ALL_RIGHTS_RESERVED or not modified
    ]
    return {
        "license": max(eligible, key=get_priority)["license"] if eligible else None,
        "licenses": sorted(set().union(*map(get_license_ids, exact))),
        "modified": sorted(modified),
        "findings": findings,
    }


def _align(slots: list[_Slot], words: list[str]) -> _Alignment:
    """Align a template to the word span with the fewest insertions and fixed-word deletions."""
    block = np.array(words, object)
    positions = np.arange(len(words) + 1)
    matches_wildcard = np.array([word not in _DECISIVE for word in words])
    cost = np.zeros((len(slots) + 1, len(words) + 1), np.int64)
    matches = [
        matches_wildcard if slot.word is None else block == slot.word for slot in slots
    ]
    for row, slot in enumerate(slots):
        row_cost = cost[row] + slot.is_fixed
        row_cost[1:] = np.where(
            matches[row], np.minimum(cost[row, :-1], row_cost[1:]), row_cost[1:]
        )
        cost[row + 1] = np.minimum.accumulate(row_cost - positions) + positions

    row, end = len(slots), int(cost[-1].argmin())
    # An optional suffix does not affect the cost, so extend the match to include it if present.
    while (
        end < len(words)
        and cost[-1, end + 1] == cost[-1, end]
        and not slots[-1].is_fixed
    ):
        end += 1
    column = end
    missing = []
    added = []
    version_mismatch = False
    while row:
        word, is_fixed = slots[row - 1]
        if (
            column
            and matches[row - 1][column - 1]
            and cost[row, column] == cost[row - 1, column - 1]
        ):
            row, column = row - 1, column - 1
        elif cost[row, column] == cost[row - 1, column] + is_fixed:
            row -= 1
            if is_fixed:
                missing.append(word)
                version_mismatch |= (
                    slots[row - 1].word in _VERSION_MARKS and word[0].isdigit()
                )
        else:
            column -= 1
            added.append(words[column])
    changes_meaning = version_mismatch or not _DECISIVE.isdisjoint(missing + added)
    return _Alignment(column, end, missing[::-1], added[::-1], changes_meaning)


def _build_lcs_table(template_words: list[str], words: list[str]) -> list[int]:
    """Build a bit-parallel longest common subsequence (LCS) table.

    The table has one integer per prefix of ``words`` and one bit per cell. Bit i is 0 if
    ``template_words[i]`` extends the LCS with that prefix.
    """
    word_masks = {}
    for i, word in enumerate(template_words):
        word_masks[word] = word_masks.get(word, 0) | 1 << i
    table = [(1 << len(template_words)) - 1]
    for word in words:
        match_bits = table[-1] & word_masks.get(word, 0)
        table.append(((table[-1] + match_bits) | (table[-1] - match_bits)) & table[0])
    return table


def _compute_lcs_scores(table: list[int]) -> np.ndarray:
    """Score each input prefix as its matched word count minus its unmatched word count."""
    unmatched = np.array([column.bit_count() for column in table])
    return 2 * (unmatched[0] - unmatched) - np.arange(len(table))


def _align_long(
    slots: list[_Slot], words: list[str], min_end: int, n_opening_words: int
) -> tuple[int, int, list[str], list[str]]:
    """Align a long license with the start of ``words``.

    Return the end index, matched word count, missing words and added words. Fixed words are aligned
    first; words in the gaps between them may then fill optional or replaceable slots.
    """
    fixed_indices = [i for i, slot in enumerate(slots) if slot.is_fixed]
    table = _build_lcs_table(_get_fixed_words(slots), words)
    end = min_end + int(_compute_lcs_scores(table)[min_end:].argmax())
    row, column, pairs = len(fixed_indices), end, []
    while row and column:
        if table[column] >> (row - 1) & 1:
            row -= 1
            continue
        column -= 1
        if table[column] >> (row - 1) & 1:
            row -= 1
            pairs.append((fixed_indices[row], column))
    for slot in slots[fixed_indices[-1] + 1 :]:
        end += words[end : end + 1] == [slot.word]

    # An omitted title does not count as missing words.
    first_slot = (
        pairs[-1][0]
        if pairs and pairs[-1][0] in fixed_indices[: n_opening_words + 1]
        else 0
    )
    missing, added = [], []
    for left, right in pairwise(
        [(first_slot - 1, -1), *reversed(pairs), (len(slots), end)]
    ):
        gap_slots = slots[left[0] + 1 : right[0]]
        gap_words = words[left[1] + 1 : right[1]]
        if gap_slots or gap_words:
            missing += _get_fixed_words(gap_slots)
            added += _find_unmatched_words(gap_slots, gap_words)
    return end, len(pairs), missing, added


def _find_unmatched_words(slots: list[_Slot], words: list[str]) -> list[str]:
    """Return the words that match no optional or replaceable slot.

    If the words contain a restriction, all of them are treated as unmatched.
    """
    if _RESTRICTION.search(" ".join(words)):
        return words
    free_slots = Counter(slot.word for slot in slots if not slot.is_fixed)
    unmatched = []
    for word in words:
        if free_slots[word]:
            free_slots[word] -= 1
        elif free_slots[None] and word not in _DECISIVE:
            free_slots[None] -= 1
        else:
            unmatched.append(word)
    return unmatched
