"""A neural network that predicts a token from its left and right context."""

import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from windrow.llm.kernels.text import (
    IS_WHITESPACE,
    IS_WORD_BYTE,
    TextBlock,
    Words,
    lengths_to_offsets,
    hash_all,
    mix64,
    iter_text_blocks,
)

# A token is a run of letters and digits, or a run of other visible characters.
_BYTE_CLASSES = np.where(IS_WHITESPACE, 0, np.where(IS_WORD_BYTE, 1, 2)).astype(
    np.uint8
)
_TOKENS_PER_STEP, _TOKENS_PER_PASS = 4_096, 16_384
_LEARNING_RATE = 0.05
_VALUES_IN_CACHE = 1 << 15
_NEGLIGIBLE_LOGIT = -32
# Pad rows to avoid power-of-two strides, which cause CPU cache conflict misses.
_ROW_PADDING = 16


def _suffix_classes(block: TextBlock, tokens: Words, n_endings: int) -> np.ndarray:
    """Hash the last two bytes of each distinct token to a suffix class, ignoring case."""
    occurrence = np.empty(len(tokens.distinct), np.intp)
    occurrence[tokens.codes.astype(np.intp)] = np.arange(len(tokens.codes))
    last = tokens.ends[occurrence] - 1
    second_last = np.maximum(last - 1, tokens.starts[occurrence])
    suffixes = (
        block.data[second_last].astype(np.uint64) << 8 | block.data[last] | 0x2020
    )
    return (mix64(suffixes) % np.uint64(n_endings)).astype(np.int32)


def count_tokens(
    n_endings: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hash, suffix class and count of each distinct token in each block."""
    for block in iter_text_blocks(batches, 4 << 20):
        tokens = block.words(_BYTE_CLASSES)
        yield pa.record_batch(
            {
                "token": hash_all(tokens.distinct).view(np.int64),
                "ending": _suffix_classes(block, tokens, n_endings),
                "n": np.bincount(tokens.codes),
            }
        )


class EncodedBlock(NamedTuple):
    """The unit, row and dictionary code of each token. The other arrays are indexed by code."""

    units: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    log_shares: np.ndarray
    is_listed: np.ndarray

    def unlisted(self, n_rows: int) -> pa.Array:
        """Return each row's distinct out-of-vocabulary tokens and their counts in that row."""
        positions = np.flatnonzero(~self.is_listed.take(self.codes))
        n_codes = len(self.hashes)
        pairs = self.rows.take(positions) * n_codes + self.codes.take(positions)
        pairs, counts = np.unique(pairs, return_counts=True)
        rows, codes = np.divmod(pairs, n_codes)
        items = pa.StructArray.from_arrays(
            [self.hashes.take(codes), counts], ["token", "repeats"]
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


class Lexicon(NamedTuple):
    """A vocabulary mapping each token to a unit (network class) and its probability within it.

    The most frequent tokens get dedicated units, and the others are grouped by suffix class.
    An out-of-vocabulary token gets the probability of one occurrence, to be scaled by its count.
    """

    tokens: np.ndarray
    units: np.ndarray
    log_shares: np.ndarray
    single_log_shares: np.ndarray
    unit_counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Table, suffixes: pa.Table, n_units: int) -> "Lexicon":
        """Build a lexicon from tokens sorted by descending count and totals per suffix class.

        Each suffix class and empty unit gets a pseudocount of 1, so no text has probability 0.
        """
        n_endings = n_units // 2
        tokens, suffix, counts = (
            vocabulary[name].to_numpy() for name in ("token", "ending", "n")
        )
        suffix_totals = np.bincount(
            suffixes["ending"].to_numpy(), suffixes["n"].to_numpy(), n_endings
        )
        oov_counts = 1 + suffix_totals - np.bincount(suffix, counts, n_endings)
        dedicated_units = n_endings + np.arange(len(tokens))
        units = np.where(dedicated_units < n_units, dedicated_units, suffix)
        totals = np.bincount(units, counts, n_units) + np.pad(
            oov_counts, (0, n_units - n_endings)
        )
        order = np.argsort(tokens)
        return cls(
            tokens[order],
            units[order],
            np.log(counts / totals[units])[order],
            -np.log(totals[:n_endings]),
            totals.clip(1),
        )

    def read(self, block: TextBlock) -> EncodedBlock:
        """Tokenise a block and look up its tokens in the vocabulary."""
        tokens = block.words(_BYTE_CLASSES)
        units = _suffix_classes(block, tokens, len(self.single_log_shares))
        log_shares = self.single_log_shares[units]
        hashes = hash_all(tokens.distinct).view(np.int64)
        in_vocabulary = np.zeros(len(hashes), bool)
        if len(self.tokens):
            # Search for the hashes in ascending order for better cache locality.
            order = np.argsort(hashes)
            indices = np.empty(len(hashes), np.intp)
            indices[order] = np.searchsorted(self.tokens[:-1], hashes.take(order))
            in_vocabulary = self.tokens[indices] == hashes
            units = np.where(in_vocabulary, self.units[indices], units)
            log_shares = np.where(in_vocabulary, self.log_shares[indices], log_shares)
        rows = np.repeat(np.arange(block.rows.num_rows), np.diff(tokens.bounds))
        codes = tokens.codes.astype(np.intp)
        units = units.astype(np.int32).take(codes)
        return EncodedBlock(units, rows, codes, hashes, log_shares, in_vocabulary)


class NetworkShape(NamedTuple):
    """The dimensions of the network, which distinguishes ``branching`` squared units."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    branching: int = 32

    @property
    def n_units(self) -> int:
        """The number of units, also used as the padding ID beyond a text's boundaries."""
        return self.branching**2

    def layers(
        self, flat: np.ndarray | None = None
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the flat parameter vector (zeros by default) and a view of it for each layer."""
        shapes = [
            (self.n_units + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.branching + 1, self.branching, self.hidden),
            (self.branching + 1, self.branching, 1),
        ]
        offsets = list(itertools.accumulate(map(math.prod, shapes), initial=0))
        # An unpickled array has a private copy of its dtype, which makes np.add.at 40 times slower.
        flat = (
            np.zeros(offsets[-1], np.float32) if flat is None else flat.view(np.float32)
        )
        parts = (flat[start:end] for start, end in itertools.pairwise(offsets))
        return flat, [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _approx_exp_inplace(values: np.ndarray) -> None:
    """Exponentiate non-positive values in place, with an absolute error under 2e-6.

    Uses the 16th power of the (2, 2) Padé approximant of exp(x / 16). Unlike ``np.exp``, plain
    arithmetic uses SIMD instructions on every CPU.
    """
    for start in range(0, len(values), _VALUES_IN_CACHE):
        chunk = values[start : start + _VALUES_IN_CACHE]
        if chunk.min() < _NEGLIGIBLE_LOGIT:
            chunk.clip(_NEGLIGIBLE_LOGIT, out=chunk)
        divisor = chunk * (1 / 192)
        divisor -= 0.5
        divisor *= chunk
        divisor += 16
        chunk /= divisor
        chunk += 1
        for _ in range(4):
            chunk *= chunk


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add values to the given rows, viewing float pairs as complex numbers where possible."""
    dtype = np.float32 if table.shape[1] % 2 else np.complex64
    cells = table.view(dtype)
    indices = np.arange(cells.size).reshape(cells.shape).take(rows, axis=0)
    np.add.at(cells.reshape(-1), indices.ravel(), values.ravel().view(dtype))


class WindowNetwork(NamedTuple):
    """A network of context embeddings, a tanh layer and a two-level hierarchical softmax.

    The last output head predicts a group of units, and that group's head predicts the unit.
    A token's probability is P(unit | context) * P(token | unit), which sums to 1 in any context.
    """

    shape: NetworkShape
    lexicon: Lexicon
    parameters: np.ndarray

    @classmethod
    def initial(cls, shape: NetworkShape, lexicon: Lexicon) -> "WindowNetwork":
        """Initialise a network that ignores its input and predicts the corpus frequencies."""
        flat, (embeddings, hidden_weights, _, biases) = shape.layers()
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        counts = lexicon.unit_counts.reshape(shape.branching, shape.branching).T
        biases[..., 0] = np.log(np.vstack([counts, counts.sum(axis=1)]))
        return cls(shape, lexicon, flat)

    def train(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run one AdaGrad pass over the texts and yield the token count and parameter deltas."""
        network = self._replace(parameters=self.parameters.copy())
        squared_grad_sum = np.ones_like(self.parameters)
        n_tokens = 0
        rng = np.random.default_rng(0)
        for block in iter_text_blocks(batches):
            units, rows, *_ = self.lexicon.read(block)
            contexts = self._contexts(units, rows)
            order = rng.permutation(len(units))
            for start in range(0, len(units), _TOKENS_PER_STEP):
                minibatch = order[start : start + _TOKENS_PER_STEP]
                flat_grad, grads = self.shape.layers()
                network.log_probabilities(
                    contexts.take(minibatch, axis=0), units[minibatch], grads
                )
                squared_grad_sum += flat_grad * flat_grad
                network.parameters[:] -= (
                    _LEARNING_RATE * flat_grad / np.sqrt(squared_grad_sum)
                )
            n_tokens += len(units)
        if n_tokens:
            delta = network.parameters - self.parameters
            yield pa.record_batch({"n_tokens": [n_tokens], "change": [delta]})

    def score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's token count and pseudo-log-likelihood, masking each token in turn.

        The ``unlisted`` tokens are scored with a count of 1; the caller adds their log-counts.
        """
        for block in iter_text_blocks(batches):
            encoded = self.lexicon.read(block)
            units, rows = encoded.units, encoded.rows
            scores = encoded.log_shares.take(encoded.codes)
            contexts = self._contexts(units, rows)
            for start in range(0, len(units), _TOKENS_PER_PASS):
                minibatch = slice(start, start + _TOKENS_PER_PASS)
                scores[minibatch] += self.log_probabilities(
                    contexts[minibatch], units[minibatch]
                )
            n_rows = block.rows.num_rows
            yield pa.record_batch(
                {
                    "doc_id": block.rows["doc_id"],
                    "n_tokens": np.bincount(rows, minlength=n_rows),
                    "log_likelihood": np.bincount(rows, scores, n_rows).astype(float),
                    "unlisted": encoded.unlisted(n_rows),
                }
            )

    def log_probabilities(
        self,
        contexts: np.ndarray,
        units: np.ndarray,
        grads: list[np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each unit given its context.

        If ``grads`` is given, fill it with the gradient of the total negative log-likelihood.
        """
        _, (embeddings, hidden_weights, heads, biases) = self.shape.layers(
            self.parameters
        )
        # Sort by group so that each head's tokens form a contiguous slice.
        members = units // self.shape.branching
        groups = units - members * self.shape.branching
        order = np.argsort(
            groups.astype(np.min_scalar_type(self.shape.branching)), kind="stable"
        )
        members = members.take(order)
        groups = groups.take(order)
        ends = np.cumsum(np.bincount(groups, minlength=self.shape.branching)).tolist()
        group_slices = [slice(*pair) for pair in zip([0, *ends], ends)]
        contexts = contexts.take(order, axis=0)
        inputs = embeddings.take(contexts, axis=0).reshape(len(units), -1)
        # Tokens are columns. A final row of ones folds the bias into each head's matmul.
        width = len(units) + _ROW_PADDING
        hidden = np.empty((self.shape.hidden + 1, width), np.float32)[:, : len(units)]
        activations, hidden[-1] = (
            np.matmul(hidden_weights.T, inputs.T, out=hidden[:-1]),
            1,
        )
        np.tanh(activations, out=activations)
        weights = np.concatenate([heads, biases], axis=2)

        padded = np.empty((2, self.shape.branching, width), np.float32)
        padded[..., len(units) :] = 0
        logits, flat_logits = padded[..., : len(units)], padded.reshape(-1)
        outputs = [
            *((logits[1, :, cols], cols) for cols in group_slices),
            (logits[0], slice(None)),
        ]
        for head, (output, cols) in zip(weights, outputs):
            np.matmul(head, hidden[:, cols], out=output)
        logits -= logits.max(axis=1, keepdims=True)
        target_rows = np.stack([groups, self.shape.branching + members])
        target_indices = target_rows * width + np.arange(len(units))
        target_logits = flat_logits.take(target_indices)
        _approx_exp_inplace(flat_logits)
        exp_sums = logits.sum(axis=1)
        log_probs = np.empty(len(units))
        log_probs[order] = (
            target_logits[0] + target_logits[1] - np.log(exp_sums[0] * exp_sums[1])
        )
        if grads is None:
            return log_probs

        logits *= 1 / exp_sums[:, None]
        flat_logits.put(target_indices, flat_logits.take(target_indices) - 1)
        d_embeddings, d_hidden_weights, d_heads, d_biases = grads
        d_weights = np.empty_like(weights)
        d_hidden = np.empty_like(activations)
        for d_head, (d_logits, cols) in zip(d_weights, outputs):
            np.matmul(d_logits, hidden[:, cols].T, out=d_head)
        d_heads[:], d_biases[:] = d_weights[..., :-1], d_weights[..., -1:]
        for head, (d_logits, cols) in zip(heads[:-1], outputs):
            np.matmul(head.T, d_logits, out=d_hidden[:, cols])
        d_hidden += heads[-1].T @ logits[0]
        activations *= activations
        d_hidden *= np.subtract(1, activations, out=activations)
        d_hidden_weights[:] = (d_hidden @ inputs).T
        _scatter_add(
            d_embeddings, contexts, np.matmul(d_hidden.T, hidden_weights.T, out=inputs)
        )
        return log_probs

    def _contexts(self, units: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return each token's context window of units, excluding itself and other texts."""
        radius = self.shape.reach
        positions = np.arange(len(units)) + radius * (rows + 1)
        padded = np.full(
            positions.max(initial=0) + radius + 1, self.shape.n_units, np.int32
        )
        padded[positions] = units
        offsets = (offset for offset in range(-radius, radius + 1) if offset)
        return np.stack([padded.take(positions + offset) for offset in offsets], axis=1)
