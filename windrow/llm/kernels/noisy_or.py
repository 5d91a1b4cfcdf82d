"""Linear sentence toxicity classifier, trained on document labels with noisy-OR pooling."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from windrow.llm.kernels.memory import releasing
from windrow.llm.kernels.text import (
    IS_WORD_BYTE,
    TextBlock,
    lengths_to_offsets,
    byte_lookup_table,
    hash_all,
    mix64,
    spread,
    iter_text_blocks,
)

_N_WEIGHTS = 1 << 23
_PREFIX_BYTES = (4, 5, 6, 7, 8)
_IS_SENTENCE_END = byte_lookup_table(b".!?\n")
# Split longer sentences so that small feature weights cannot accumulate without bound.
_MAX_SENTENCE_WORDS = 48
_INITIAL_BIAS = -7.0


class Bags(NamedTuple):
    """Documents as bags of sentences. A sentence ends at a line feed or at one of ``.!?``."""

    # Word and prefix hashes per distinct word. ``words`` maps each occurrence to its column here.
    features: np.ndarray
    words: np.ndarray
    words_per_sentence: np.ndarray
    sentences_per_document: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> tuple["Bags", np.ndarray]:
        """Return a block's bags and the start and end byte offsets of each sentence."""
        words = block.words(IS_WORD_BYTE)
        breaks = np.searchsorted(
            words.starts, np.flatnonzero(_IS_SENTENCE_END.take(block.data))
        )
        is_start = np.zeros(len(words.codes) + 1, bool)
        is_start[breaks] = is_start[words.bounds] = True
        lengths = np.diff(np.flatnonzero(is_start))
        is_start[:-1] = (
            spread(np.zeros_like(lengths), lengths) % _MAX_SENTENCE_WORDS == 0
        )
        offsets = np.flatnonzero(is_start)
        prefixes = np.array(words.distinct, "S8").view("<u8")
        hashes = (
            mix64(mix64(prefixes << np.uint64(64 - 8 * n)) + np.uint64(n))
            for n in _PREFIX_BYTES
        )
        features = np.stack([hash_all(words.distinct), *hashes]) % np.uint64(_N_WEIGHTS)
        n_sentences = np.diff(np.searchsorted(offsets, words.bounds))
        bags = cls(
            features.astype(np.int32), words.codes, np.diff(offsets), n_sentences
        )
        return bags, np.stack([words.starts[offsets[:-1]], words.ends[offsets[1:] - 1]])

    @classmethod
    def joined(cls, parts: list["Bags"]) -> "Bags":
        """Concatenate the bags of several blocks and merge their vocabularies."""
        features = np.concatenate([part.features for part in parts], axis=1)
        dedup_keys = features[0].astype(np.int64) * _N_WEIGHTS + features[-1]
        _, unique_idx, codes = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        offsets = lengths_to_offsets([part.features.shape[1] for part in parts])
        codes = codes.astype(np.int32)
        return cls(
            features[:, unique_idx],
            np.concatenate(
                [codes[part.words + offset] for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.words_per_sentence for part in parts]),
            np.concatenate([part.sentences_per_document for part in parts]),
        )


def _group_indices(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


class NoisyOr(NamedTuple):
    """Noisy-OR model where sentence s is toxic with p(s) = sigmoid(bias + sum of feature weights).

    A document is toxic if any sentence is, with probability 1 - product of (1 - p(s)). Weights are
    non-negative so that padding toxic text with benign words cannot mask it. Training needs the
    leak probability sigmoid(bias) to absorb labels that no feature explains. Scoring excludes it,
    so length alone never makes a text toxic.
    """

    bias: float = _INITIAL_BIAS
    features: np.ndarray = np.empty(0, np.int32)
    weights: np.ndarray = np.empty(0, np.float32)

    @classmethod
    def fit(cls, sample: pa.Table, l1_penalty: float, n_steps: int) -> "NoisyOr":
        """Fit with Adam, minimising the log loss on ``label`` weighted by ``weight``.

        ``l1_penalty`` forces a sparse feature set to explain all toxic documents, which attributes
        labels to the right sentences. A feature must occur in at least two toxic documents.
        """
        labels = sample["label"].to_numpy()
        sample_weights = sample["weight"].to_numpy()
        if not labels.any():
            return cls(-np.inf)
        bags = Bags.joined(
            [Bags.of(block)[0] for block in iter_text_blocks(sample.to_batches())]
        )
        doc_idx = _group_indices(bags.sentences_per_document)
        candidates, sentence_idx, feature_idx = _candidate_occurrences(
            bags, doc_idx, labels
        )

        # The bias is the last parameter.
        theta = np.append(np.zeros(len(candidates)), _INITIAL_BIAS)
        first_moment = np.zeros_like(theta)
        second_moment = np.zeros_like(theta)
        for step in range(1, n_steps + 1):
            logits = theta[-1] + np.bincount(
                sentence_idx, theta[feature_idx], len(doc_idx)
            )
            hazards = np.logaddexp(0, logits)
            doc_hazards = np.bincount(doc_idx, hazards, len(labels)).clip(1e-12, 50)
            doc_grad = sample_weights * np.where(
                labels == 1, -1 / np.expm1(doc_hazards), 1
            )
            logit_grad = doc_grad[doc_idx] * np.exp(logits - hazards)
            weight_grad = (
                np.bincount(feature_idx, logit_grad[sentence_idx], len(candidates))
                + l1_penalty
            )
            gradient = np.append(weight_grad, logit_grad.sum())
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            learning_rate = 0.5 * (1 - (step - 1) / n_steps)
            theta -= (
                learning_rate
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 0.1)
            )
            theta[:-1] = theta[:-1].clip(0)
        nonzero = np.flatnonzero(theta[:-1])
        return cls(
            float(theta[-1]), candidates[nonzero], theta[nonzero].astype(np.float32)
        )

    @releasing
    def score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with a toxicity ``score`` and the flagged ``sentences``."""
        dense_weights = np.zeros(_N_WEIGHTS, np.float32)
        dense_weights[self.features] = self.weights
        for block in iter_text_blocks(batches):
            bags, spans = Bags.of(block)
            doc_idx = _group_indices(bags.sentences_per_document)
            word_weights = dense_weights[bags.features].sum(axis=0)[bags.words]
            logits = self.bias + np.bincount(
                _group_indices(bags.words_per_sentence), word_weights
            )
            hazards = np.logaddexp(0, logits) - np.logaddexp(0, self.bias)
            scores = 0.0 - np.expm1(-np.bincount(doc_idx, hazards, block.rows.num_rows))
            probs = -np.expm1(-hazards)
            max_probs = np.zeros(len(scores))
            np.maximum.at(max_probs, doc_idx, probs)
            flagged = (scores[doc_idx] >= 0.5) & (
                probs >= max_probs.clip(max=0.5)[doc_idx]
            )
            sentences = _sentence_spans(
                block, doc_idx[flagged], spans[:, flagged], probs[flagged]
            )
            rows = block.rows.drop_columns("text").append_column(
                "score", pa.array(scores)
            )
            yield rows.append_column("sentences", sentences)


def _candidate_occurrences(
    bags: Bags, doc_idx: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate features and each occurrence's sentence index and candidate index.

    A candidate occurs in at least two toxic documents and is at least twice as frequent in toxic
    documents as in non-toxic ones.
    """
    sentence_idx = _group_indices(bags.words_per_sentence)
    is_toxic = (labels == 1)[doc_idx][sentence_idx]
    vocab_size = bags.features.shape[1]
    toxic_words = bags.words[is_toxic]
    toxic_counts = np.bincount(toxic_words, minlength=vocab_size)
    benign_counts = np.bincount(bags.words[~is_toxic], minlength=vocab_size)
    freq_margin = (
        toxic_counts * benign_counts.sum() - 2 * benign_counts * toxic_counts.sum()
    )
    min_doc = np.full(vocab_size, len(labels), np.int32)
    max_doc = np.full(vocab_size, -1, np.int32)
    np.minimum.at(min_doc, toxic_words, doc_idx[sentence_idx[is_toxic]])
    np.maximum.at(max_doc, toxic_words, doc_idx[sentence_idx[is_toxic]])

    candidates = np.empty(0, np.int32)
    for features in bags.features:
        order = np.argsort(features)
        unique_features, starts = np.unique(features[order], return_index=True)
        feature_min_doc = np.minimum.reduceat(min_doc[order], starts)
        in_multiple_docs = feature_min_doc < np.maximum.reduceat(max_doc[order], starts)
        is_predictive = np.add.reduceat(freq_margin[order], starts) >= 0
        candidates = np.union1d(
            candidates, unique_features[in_multiple_docs & is_predictive]
        )
    sentences, columns = [], []
    for features in bags.features:
        is_match = np.isin(features, candidates)[bags.words]
        sentences.append(sentence_idx[is_match])
        columns.append(
            np.searchsorted(candidates, features).astype(np.int32)[bags.words[is_match]]
        )
    return candidates, *(
        np.concatenate(parts, dtype=np.intp) for parts in (sentences, columns)
    )


def _sentence_spans(
    block: TextBlock, row_idx: np.ndarray, spans: np.ndarray, probs: np.ndarray
) -> pa.Array:
    """Build a list of scored sentence spans per row, converting byte offsets to code points."""
    continuations = np.flatnonzero(block.data >> 6 == 2)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    start, end = (to_code_points(spans) - to_code_points(block.bounds[row_idx])).astype(
        np.int32
    )
    sentences = pa.StructArray.from_arrays(
        [start, end, probs], ["start", "end", "score"]
    )
    sentence_counts = np.bincount(row_idx, minlength=block.rows.num_rows)
    return pa.ListArray.from_arrays(lengths_to_offsets(sentence_counts), sentences)
