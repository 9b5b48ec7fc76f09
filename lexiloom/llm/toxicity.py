"""Score texts for toxicity with a subsequence-kernel support vector machine (SVM).

Training examples and landmarks are sliding windows of one to four words within a sentence. A text's score is the
maximum over the windows of all its sentences, so the model detects both toxic words and toxic phrases made of
individually harmless words. The kernel matches subsequences with gaps, which makes it robust to inserted letters and
to unseen suffixes of a known stem. Words split by punctuation, digits or spaces are rejoined.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.llm.batches import (
    WordCache,
    slice_by_bytes,
    expand_ranges,
    lengths_to_offsets,
)
from lexiloom.llm.columns import text_or_empty
from lexiloom.llm.sentence_windows import (
    LONGEST_WORD,
    SentenceWindows,
    sentence_windows,
)
from lexiloom.llm.string_kernel import SubsequenceKernel, fit_svm, nystrom_map
from lexiloom.operators.ranking import get_top_k
from lexiloom.runtime.scratch import materialize, release

THRESHOLD = 0.3

# A sentence ends at a newline or at terminal punctuation before whitespace. Spans over 500 characters are split.
_SENTENCE_PATTERN = r"(?s)\S.{0,498}?(?:[.!?](?=\s)|\n|$)|\S.{0,499}"
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_STEM_LENGTHS = range(4, 10)
# Assumed probability that a text containing a toxic term is labelled toxic.
_LABEL_RELIABILITY = 0.9
# A toxic label is attributed to the text's top-scoring word and to any word that reaches this fraction of its score.
_NEAR_BEST_RATIO = 0.7
# Number of obfuscated variants added per toxic landmark, and their relative misclassification cost.
_DISGUISES, _DISGUISE_COST = 4, 1 / 16
_MINING_ROUNDS = 3
# Number of low-order hash bits that store the example ID when counting windows.
_EXAMPLE_BITS = 20
# Log odds of toxicity at the decision boundary, and their increase per unit of margin.
_BOUNDARY_ODDS = math.log(THRESHOLD / (1 - THRESHOLD))
_SLOPE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for the toxicity model.

    Training uses at most ``max_texts`` labelled texts and ``max_sentences`` sentences per class, sampled by hash.
    ``landmarks`` is the number of windows that span the kernel's Nystrom feature space, and ``cost`` is the SVM
    regularisation parameter, which trades training errors against margin width.
    """

    max_texts: int = 4000
    max_sentences: int = 150_000
    landmarks: int = 640
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted SVM. A word's margin is ``bias`` plus ``coefficients`` dotted with its kernel values at ``landmarks``."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0

    def folded(self) -> np.ndarray:
        return self.kernel.fold(self.landmarks, np.array(self.coefficients))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the sentences of ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    All windows of a clean text are negatives. Only the top-scoring windows of a toxic text are positives, so texts
    may be single sentences or whole documents. Null IDs and labels are ignored. An ID with conflicting labels is
    treated as toxic, and an ID with several texts uses the lexicographically greatest. If either class has no words,
    the model predicts every text as clean.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = DataFrame.union(
        *(
            get_top_k(doc_labels.filter(condition), config.max_texts, hash_order)
            for condition in ("toxic", "not toxic")
        )
    )
    example_col = (2 * F.col("rank") + F.col("toxic").cast("long")).alias("example")
    sentences = F.slice(
        F.regexp_extract_all(text_or_empty(), F.lit(_SENTENCE_PATTERN), 0),
        1,
        config.max_sentences,
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(example_col)
    )
    texts = materialize(
        texts.agg(F.max("text").alias("text")).select(
            "example", sentences.alias("sentences")
        )
    )
    selected_ids = []
    sentence_budget = [config.max_sentences] * 2
    for example_id, num_sentences in sorted(
        texts.select("example", F.size("sentences")).collect()
    ):
        if num_sentences <= sentence_budget[example_id % 2]:
            selected_ids.append(example_id)
            sentence_budget[example_id % 2] -= num_sentences
    selected = F.broadcast(
        docs.sparkSession.createDataFrame(
            pa.table({"example": pa.array(selected_ids, pa.int64())})
        )
    )
    sample = (
        texts.join(selected, "example")
        .select("example", F.posexplode("sentences"))
        .toArrow()
    )
    release(texts)
    sample = sample.sort_by([("example", "ascending"), ("pos", "ascending")])
    return fit_sentences(
        sample["col"].combine_chunks(), sample["example"].to_numpy(), config
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 if ``score >= threshold``, otherwise 0.

    Texts are scored in full, without truncation. A text that is null or has no letters scores 0. The score depends
    only on the row's ``text``, so IDs may be null or duplicated. Empty input returns an empty DataFrame. Other columns
    are preserved, unless they share a name with an output column.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for margins in text_margins(batches, model):
            yield pa.array(0.5 + 0.5 * np.tanh((_BOUNDARY_ODDS + _SLOPE * margins) / 2))

    scored = docs.withColumn("score", score(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def text_margins(
    batches: Iterable[pa.Array], model: ToxicityModel
) -> Iterator[np.ndarray]:
    """Yield one array per batch with each text's maximum margin over all its windows."""
    kernel, folded = model.kernel, model.folded()
    word_scores = WordCache(
        lambda words: pa.array(kernel.apply(words.to_pylist(), folded))
    )

    def get_max_variant_scores(tokens: pa.Array) -> pa.Array:
        variants = _expand_token_variants(tokens)
        return pa.array(
            _max_by_group(
                pc.list_parent_indices(variants),
                word_scores(variants.flatten()),
                len(tokens),
            )
        )

    token_scores = WordCache(get_max_variant_scores)
    for texts in batches:
        scores = np.empty(len(texts))
        for rows in slice_by_bytes(texts):
            row_indices, tokens = _tokens(texts[rows])
            max_scores = _max_by_group(
                row_indices, token_scores(tokens), len(texts[rows])
            )
            for windows in sentence_windows(texts[rows]):
                is_candidate = kernel.screen(
                    windows.text, windows.starts, windows.stops, folded
                ) > np.maximum(max_scores[windows.owners], 0)
                np.maximum.at(
                    max_scores,
                    windows.owners[is_candidate],
                    kernel.apply(windows.spelled(is_candidate), folded),
                )
            scores[rows] = max_scores
        yield scores + model.bias


def fit_sentences(
    sentences: pa.Array, example_ids: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit the model on a sample. ``example_ids`` identifies each sentence's source text; odd IDs are toxic."""
    vocabulary, text_ids, word_ids = _word_incidence(sentences, example_ids)
    is_toxic = text_ids % 2 == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(config.kernel)
    toxic_counts, clean_counts = (
        np.bincount(word_ids[mask], minlength=len(vocabulary))
        for mask in (is_toxic, ~is_toxic)
    )
    text_ids, word_ids, base_rate = (
        text_ids[is_toxic],
        word_ids[is_toxic],
        min(is_toxic.mean(), 0.5),
    )
    evidence = _max_stem_evidence(
        vocabulary, _log_likelihood_ratio(toxic_counts, clean_counts, base_rate)
    )[word_ids]
    max_evidence = _max_by_group(text_ids, evidence, text_ids.max() + 1)
    phrases = _select_suspicious_phrases(
        sentences, example_ids, base_rate, max_evidence / _NEAR_BEST_RATIO
    )
    is_attributed = (
        evidence >= np.minimum(max_evidence, _NEAR_BEST_RATIO * max_evidence)[text_ids]
    ) & ~np.isin(text_ids, list(phrases))
    attribution_counts = np.bincount(word_ids[is_attributed], minlength=len(vocabulary))
    words = vocabulary.to_numpy(zero_copy_only=False)
    is_positive = attribution_counts > clean_counts
    is_negative = (clean_counts > 0) & (attribution_counts <= clean_counts)
    toxic_terms = Counter(phrases.values()) + Counter(
        dict(zip(words[is_positive], attribution_counts[is_positive]))
    )
    return _fit_windows(
        toxic_terms,
        words[is_negative],
        clean_counts[is_negative],
        sentences.filter(example_ids % 2 == 0),
        config,
    )


def _fit_windows(
    toxic_terms: Counter[str],
    words: np.ndarray,
    counts: np.ndarray,
    sentences: pa.Array,
    config: TrainingConfig,
) -> ToxicityModel:
    """Train the SVM to separate ``toxic_terms`` from all windows of the clean ``sentences``.

    Negatives far outnumber positives, so this uses hard negative mining. It starts with the most frequent clean
    ``words``. Each round adds the words that the current model scores highest, plus the highest-scoring multi-word
    windows from that round's shard of the sentences.
    """
    kernel = config.kernel
    batch_size = 2 * config.landmarks
    if not toxic_terms:
        return ToxicityModel(kernel)
    terms, term_counts = zip(*toxic_terms.most_common())
    term_weights = np.sqrt(term_counts)
    landmarks = list(terms[: max(config.landmarks // 2, 1)])
    positives = [*terms, *_augment_with_insertions(landmarks)]
    positive_costs = np.append(
        term_weights, term_weights[: len(landmarks)].repeat(_DISGUISES) * _DISGUISE_COST
    )
    is_unused, phrases = np.ones(len(words), bool), []
    model = ToxicityModel(kernel, terms, tuple(term_weights))
    negative_ids = _top_k_indices(counts, is_unused, batch_size // 2)
    for rounds_left in range(_MINING_ROUNDS, 0, -1):
        is_unused[negative_ids], folded = False, model.folded()
        negative_ids = np.append(
            _top_k_indices(kernel.apply(words, folded), is_unused, batch_size),
            negative_ids,
        )
        shard = sentences.filter(
            np.arange(len(sentences)) % _MINING_ROUNDS == rounds_left - 1
        )
        phrases = (
            _top_margin_phrases(shard, kernel, folded, set(phrases), batch_size // 2)
            + phrases
        )
        landmark_budget = (config.landmarks - len(landmarks)) // rounds_left
        landmarks += [
            *phrases[: landmark_budget // 4],
            *words[negative_ids[: landmark_budget - landmark_budget // 4]],
        ]
        projection = nystrom_map(kernel.gram(landmarks, landmarks))
        features = (
            kernel.gram([*positives, *words[negative_ids], *phrases], landmarks)
            @ projection
        )
        costs = np.concatenate(
            [positive_costs, np.sqrt(counts[negative_ids]), np.ones(len(phrases))]
        )
        labels = np.repeat([1, -1], [len(positives), len(negative_ids) + len(phrases)])
        weights, bias = fit_svm(features, labels, config.cost * costs)
        model = ToxicityModel(
            kernel, tuple(landmarks), tuple((projection @ weights).tolist()), bias
        )
    return model


def _select_suspicious_phrases(
    sentences: pa.Array,
    example_ids: np.ndarray,
    base_rate: float,
    thresholds: np.ndarray,
) -> dict[int, str]:
    """Map toxic examples to their top-scoring window, where it outscores any single word. Ties go to the longest."""

    def get_document_frequencies(label: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct window hashes of a class and the number of its texts that contain each."""
        batches = _iter_class_windows(sentences, example_ids, label)
        packed = [
            windows.hashes >> _EXAMPLE_BITS << _EXAMPLE_BITS | text_ids
            for windows, text_ids in batches
        ]
        pairs = np.sort(np.concatenate([np.empty(0, np.int64), *packed]))
        return np.unique(
            np.delete(pairs, np.flatnonzero(pairs[1:] == pairs[:-1])) >> _EXAMPLE_BITS,
            return_counts=True,
        )

    (keys, toxic_counts), (clean_keys, clean_counts) = get_document_frequencies(
        1
    ), get_document_frequencies(0)
    # Correct for multiple comparisons: with this many candidates, weaker evidence would occur by chance.
    min_evidence = math.log(max(len(keys), 1))
    keys, toxic_counts = (
        column[_log_likelihood_ratio(toxic_counts, 0, base_rate) > min_evidence]
        for column in (keys, toxic_counts)
    )
    clean_by_key = dict(
        zip(
            *(
                column[np.isin(clean_keys, keys)].tolist()
                for column in (clean_keys, clean_counts)
            )
        )
    )
    evidence = _log_likelihood_ratio(
        toxic_counts,
        np.array([clean_by_key.get(key, 0) for key in keys.tolist()]),
        base_rate,
    )
    best = {}
    for windows, text_ids in (
        _iter_class_windows(sentences, example_ids, 1) if len(keys) else ()
    ):
        indices = np.minimum(
            keys.searchsorted(windows.hashes >> _EXAMPLE_BITS), len(keys) - 1
        )
        is_match = (keys[indices] == windows.hashes >> _EXAMPLE_BITS) & (
            evidence[indices] > np.maximum(thresholds[text_ids], min_evidence)
        )
        for example_id, score, phrase in zip(
            text_ids[is_match].tolist(),
            evidence[indices[is_match]],
            windows.spelled(is_match),
        ):
            best[example_id] = max(
                best.get(example_id, ()), (score, len(phrase), phrase)
            )
    return {example_id: phrase for example_id, (*_, phrase) in best.items()}


def _iter_class_windows(
    sentences: pa.Array, example_ids: np.ndarray, label: int
) -> Iterator[tuple[SentenceWindows, np.ndarray]]:
    """Yield batches of windows from the clean (0) or toxic (1) texts, with each window's example ID."""
    sentences, example_ids = (
        sentences.filter(example_ids % 2 == label),
        example_ids[example_ids % 2 == label],
    )
    for rows in slice_by_bytes(sentences):
        yield from (
            (windows, example_ids[rows][windows.owners])
            for windows in sentence_windows(sentences[rows])
        )


def _top_margin_phrases(
    sentences: pa.Array,
    kernel: SubsequenceKernel,
    folded: np.ndarray,
    exclude: set[str],
    k: int,
) -> list[str]:
    """Return the ``k`` windows with the highest margins, skipping those in ``exclude``."""
    top_scores: dict[str, float] = {}
    for windows in (
        windows
        for rows in slice_by_bytes(sentences)
        for windows in sentence_windows(sentences[rows])
    ):
        scores = kernel.screen(windows.text, windows.starts, windows.stops, folded)
        is_candidate = scores > (
            min(top_scores.values()) if len(top_scores) == k else 0
        )
        top_scores.update(
            entry
            for entry in zip(windows.spelled(is_candidate), scores[is_candidate])
            if entry[0] not in exclude
        )
        top_scores = dict(Counter(top_scores).most_common(k))
    return list(top_scores)


def _word_incidence(
    sentences: pa.Array, example_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and the distinct (example ID, word index) pairs as two parallel arrays."""
    variant_cache = WordCache(_expand_token_variants)
    pairs = [pa.table({"example": example_ids[:0], "word": sentences[:0]})]
    for rows in slice_by_bytes(sentences):
        row_indices, tokens = _tokens(sentences[rows])
        words = variant_cache(tokens)
        occurrences = pa.table(
            {
                "example": example_ids[rows][row_indices][
                    pc.list_parent_indices(words)
                ],
                "word": words.flatten(),
            }
        )
        pairs.append(
            occurrences.group_by(["example", "word"], use_threads=False).aggregate([])
        )
    table = pa.concat_tables(pairs)
    vocabulary = table["word"].unique().sort()
    packed = np.sort(
        table["example"].to_numpy() << 32
        | pc.index_in(table["word"], vocabulary).to_numpy()
    )
    return vocabulary, *np.divmod(packed[np.diff(packed, prepend=-1) > 0], 1 << 32)


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray | int, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio that a window makes texts toxic, versus labels occurring at ``base_rate``."""
    return toxic_counts * np.log(
        _LABEL_RELIABILITY / base_rate
    ) + clean_counts * np.log((1 - _LABEL_RELIABILITY) / (1 - base_rate))


def _max_stem_evidence(vocabulary: pa.Array, evidence: np.ndarray) -> np.ndarray:
    """Return, for each word, the maximum of its own evidence and the total evidence of each of its stems."""
    stems = (
        pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode().indices
        for length in _STEM_LENGTHS
    )
    return np.max(
        [evidence, *(np.bincount(stem, evidence)[stem] for stem in stems)], axis=0
    ).astype(np.float32)


def _augment_with_insertions(words: Sequence[str]) -> list[str]:
    """Return ``_DISGUISES`` variants of each word, with a random letter inserted at evenly spaced positions."""
    rng = np.random.default_rng(0)
    insertions = (
        (word, 1 + (len(word) - 1) * i // _DISGUISES)
        for word in words
        for i in range(_DISGUISES)
    )
    return [
        word[:pos] + string.ascii_lowercase[rng.integers(26)] + word[pos:]
        for word, pos in insertions
    ]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return row indices and lowercase tokens. Runs of three or more single characters also form a joined token."""
    token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    row_indices = pc.list_parent_indices(token_lists).to_numpy()
    tokens = token_lists.flatten()
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    edges = np.flatnonzero(
        np.diff(
            is_single_char[1:]
            & is_single_char[:-1]
            & (row_indices[1:] == row_indices[:-1]),
            prepend=False,
            append=False,
        )
    )
    starts, stops = edges[::2], edges[1::2] + 1
    starts, stops = starts[stops - starts >= 3], stops[stops - starts >= 3]
    runs = pa.LargeListArray.from_arrays(
        lengths_to_offsets(stops - starts), tokens.take(expand_ranges(starts, stops))
    )
    return np.append(row_indices, row_indices[starts]), pa.concat_arrays(
        [tokens, pc.binary_join(runs, "")]
    )


def _expand_token_variants(tokens: pa.Array) -> pa.Array:
    """Return each token's candidate words: its runs of letters, and all its letters joined after leetspeak decoding."""

    def get_variants(token: str) -> list[str]:
        words = _LETTERS_PATTERN.findall(token)
        if words and len(words[0]) < len(stripped := token.rstrip(".,;:!?")):
            words.append(
                "".join(_LETTERS_PATTERN.findall(stripped.translate(_LEETSPEAK_TABLE)))
            )
        if len(token) <= LONGEST_WORD:
            return words
        step = LONGEST_WORD // 2
        return [
            word[i : i + LONGEST_WORD]
            for word in words
            for i in range(0, max(len(word) - step, 1), step)
        ]

    return pa.array(
        map(get_variants, tokens.to_numpy(zero_copy_only=False)), pa.list_(pa.string())
    )


def _max_by_group(
    groups: np.ndarray | pa.Array, values: np.ndarray | pa.Array, num_groups: int
) -> np.ndarray:
    result = np.full(num_groups, -np.inf, np.float32)
    np.maximum.at(result, np.asarray(groups), np.asarray(values))
    return result


def _top_k_indices(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]
