"""Licence detection: a classifier predicts each paragraph's licence family, and template matching confirms it."""

import math
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, pmod, split, xxhash64

from lapledger.llm import licence_templates
from lapledger.llm.arrays import (
    PUNCTUATION,
    WHITESPACE,
    Lists,
    build_byte_classes,
    extend_hashes,
    find_sorted_indices,
    lengths_to_offsets,
    split_words,
    to_list,
)
from lapledger.llm.columns import sanitize_text, with_text_columns
from lapledger.storage.folders import materialize

UNKNOWN_FAMILY = "unknown"
WORD_BYTE_CLASSES = build_byte_classes(WHITESPACE + PUNCTUATION)
# A newline ends a paragraph unless it is a line wrap, i.e. it follows a word or comma and precedes more text.
PARAGRAPH_END_PATTERN = r"\n(?:(?<![A-Za-z0-9,]\n)(?<![A-Za-z0-9,]\r\n)|(?=[ \t\r]*\n))"
COPYRIGHT_LINE = "Copyright 2020 The Authors. All rights reserved."
MIN_SIMILARITY = 0.8
CALIBRATION_FOLDS = 5
FINDINGS_SCHEMA = (
    "findings array<struct<family: string, start: long, end: long, probability: double, similarity: double, "
    "confirmed: boolean>>"
)


class LicenceTemplates:
    """Template index whose unigrams and bigrams form the feature vocabulary, so most prose has very few features."""

    def __init__(self, wordings: Sequence[tuple[str, str]]):
        self.classes = [UNKNOWN_FAMILY, *sorted({family for family, _ in wordings})]
        self.class_of = np.array([self.classes.index(family) for family, _ in wordings])
        unigrams, bigrams = _hash_word_ngrams(pa.array([text for _, text in wordings]))
        self.vocabulary = np.unique(np.concatenate([unigrams.values, bigrams.values]))
        incidence = np.zeros((len(self.vocabulary), len(wordings)), bool)
        for ngrams in (unigrams, bigrams):
            incidence[
                find_sorted_indices(self.vocabulary, ngrams.values), ngrams.owners
            ] = True
        family_counts = np.array(
            [len(set(self.class_of[template_mask])) for template_mask in incidence]
        )
        # Down-weight n-grams shared by many families so that templates match mainly on their distinctive n-grams.
        self.shares = incidence / family_counts[:, None]
        self.shares /= self.shares.sum(axis=0)
        self.sizes = incidence.sum(axis=0)
        self.in_copyright_line = (
            self.similarities(self.features(pa.array([COPYRIGHT_LINE])).values) == 1
        )

    def features(self, paragraphs: pa.Array) -> Lists:
        """Return each paragraph's distinct features. Features are binary so long prose cannot outweigh a notice."""
        vocab_size = len(self.vocabulary)
        encoded_pairs = []
        for ngrams in _hash_word_ngrams(paragraphs):
            vocab_indices = (
                pc.index_in(ngrams.values, pa.array(self.vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            in_vocab = ngrams.holding(vocab_indices).where(vocab_indices >= 0)
            encoded_pairs.append(in_vocab.owners * vocab_size + in_vocab.values)
        paragraph_indices, features = np.divmod(
            np.sort(pc.unique(np.concatenate(encoded_pairs))), vocab_size
        )
        return Lists(
            features,
            lengths_to_offsets(
                np.bincount(paragraph_indices, minlength=len(paragraphs))
            ),
        )

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of each template's n-grams that are present in `features`."""
        return self.shares[features].sum(axis=0).round(9)


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated multinomial logistic regression model with one row of `weights` per feature."""

    templates: LicenceTemplates
    weights: np.ndarray
    intercepts: np.ndarray
    min_similarity: float = MIN_SIMILARITY

    def probabilities(self, features: Lists) -> np.ndarray:
        """Return class probabilities with one row per paragraph and one column per class."""
        return _softmax(
            features.holding(self.weights[features.values]).sums(np.float64)
            + self.intercepts
        )

    def scan(self, texts: pa.Array) -> list[list]:
        """Return a single output column containing the licence findings for each text."""
        data = Lists.of_bytes(texts)
        end_regex = re.compile(PARAGRAPH_END_PATTERN.encode())
        content = data.values.tobytes()
        breaks = [
            match.end()
            for span in pairwise(data.offsets.tolist())
            for match in end_regex.finditer(content, *span)
        ]
        boundaries = np.union1d(data.offsets, np.array(breaks, np.int64))
        features = self.templates.features(
            Lists(data.values, boundaries).to_binary().view(pa.large_string())
        )
        probabilities = self.probabilities(features)
        predicted = probabilities.argmax(axis=1)
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for paragraph_idx in np.flatnonzero(predicted):
            paragraph_features = features.values[
                features.offsets[paragraph_idx] : features.offsets[paragraph_idx + 1]
            ]
            text_idx = (
                np.searchsorted(data.offsets, boundaries[paragraph_idx], "right") - 1
            )
            untrimmed = content[
                boundaries[paragraph_idx] : boundaries[paragraph_idx + 1]
            ]
            start = (
                boundaries[paragraph_idx + 1]
                - data.offsets[text_idx]
                - len(untrimmed.lstrip())
            )
            for family, result in self._notices(
                paragraph_features, probabilities[paragraph_idx]
            ).items():
                findings[text_idx].append(
                    (
                        self.templates.classes[family],
                        start,
                        start + len(untrimmed.strip()),
                        *result,
                    )
                )
        return [findings]

    def _notices(
        self, features: np.ndarray, probabilities: np.ndarray
    ) -> dict[int, tuple[float, float, bool]]:
        """Map each licence family detected in a paragraph to (probability, similarity, confirmed).

        Matching templates consume features greedily, in descending order of similarity. A template is accepted only
        if it still matches on the unconsumed features, so one notice does not also match similar licences. For any
        family other than the top prediction, the paragraph is reclassified without the other templates' features.
        """
        templates = self.templates
        top_family = probabilities.argmax()
        similarities = templates.similarities(features)
        is_top_family = templates.class_of == top_family
        matching = np.flatnonzero(
            (similarities >= self.min_similarity)
            & (is_top_family | ~templates.in_copyright_line)
        )
        in_notices = templates.shares[np.ix_(features, matching)].any(axis=1)
        consumed = np.zeros(len(features), bool)
        detected = {}
        for template in sorted(
            matching, key=lambda i: (-similarities[i], -templates.sizes[i])
        ):
            family = templates.class_of[template]
            feature_weights = templates.shares[features, template]
            remaining = feature_weights[~consumed].sum()
            missing = 1 - similarities[template]
            if (
                family in detected
                or remaining < self.min_similarity * (remaining + missing) - 1e-9
                or not remaining
            ):
                continue
            isolated_features = features[(feature_weights > 0) | ~in_notices]
            class_probs = (
                probabilities
                if family == top_family
                else self._probabilities_of(isolated_features)
            )
            if class_probs.argmax() == family:
                detected[family] = (
                    class_probs[family],
                    float(similarities[template]),
                    True,
                )
                consumed |= feature_weights > 0
        if (
            best_similarity := float(similarities[is_top_family].max())
        ) < self.min_similarity:
            detected[top_family] = probabilities[top_family], best_similarity, False
        return detected

    def _probabilities_of(self, features: np.ndarray) -> np.ndarray:
        return self.probabilities(Lists(features, np.array([0, len(features)])))[0]


def train_licence_model(
    documents: DataFrame,
    text: str = "text",
    wordings: Sequence[tuple[str, str]] | None = None,
    max_paragraphs: int = 3_000,
    num_variants: int = 10,
    seed: int = 0,
) -> LicenceModel:
    """Train the classifier on the (family, text) templates in `wordings` and on prose sampled from the corpus.

    Each template is augmented `num_variants` times by randomly dropping a word, prepending a copyright line or adding
    surrounding prose. The unknown class is trained on hard negatives and up to `max_paragraphs` sampled paragraphs
    that resemble no template; the corpus may be empty. A fifth of the examples is held out for probability calibration.
    """
    wordings = licence_templates.templates() if wordings is None else wordings
    templates = LicenceTemplates(wordings)
    prose = _sample_prose(documents, text, templates, max_paragraphs)
    labelled = [
        *wordings,
        *(
            (UNKNOWN_FAMILY, negative)
            for negative in licence_templates.build_negative_examples()
        ),
    ]
    rng = random.Random(seed)
    augmented = [
        (family, _augment_template(family, template, prose, rng))
        for family, template in labelled
        for _ in range(num_variants)
    ]
    examples = [*(example for example in labelled for _ in range(2)), *augmented]
    families, example_texts = zip(
        *examples, *((UNKNOWN_FAMILY, paragraph) for paragraph in ["", *prose])
    )
    table = pa.table(
        {
            "label": [templates.classes.index(family) for family in families],
            "grams": templates.features(pa.array(example_texts))
            .to_arrow()
            .cast(pa.list_(pa.string())),
            "held_out": np.arange(len(example_texts)) % CALIBRATION_FOLDS == 1,
        }
    )
    feature_names = [str(feature) for feature in range(len(templates.vocabulary))]
    examples_df = materialize(documents.sparkSession.createDataFrame(table).coalesce(1))
    features_df = CountVectorizerModel.from_vocabulary(
        feature_names, "grams", "features"
    ).transform(examples_df)
    regression = LogisticRegression(
        family="multinomial", regParam=2e-5, maxIter=40, standardization=False
    )
    model = regression.fit(features_df.where("NOT held_out"))
    held_out_df = model.transform(features_df.where("held_out")).select(
        "label", vector_to_array(col("rawPrediction"))
    )
    scale, bias = calibrate(*map(np.array, zip(*held_out_df.collect())))
    intercepts = scale * model.interceptVector.toArray()
    intercepts[0] += bias
    return LicenceModel(
        templates, scale * model.coefficientMatrix.toArray().T.copy(), intercepts
    )


def calibrate(labels: np.ndarray, logits: np.ndarray) -> tuple[float, float]:
    """Grid-search for the logit scale and unknown-class bias that minimize log loss on held-out examples."""

    def log_loss(params: tuple[float, float]) -> float:
        scaled = params[0] * logits
        scaled[:, 0] += params[1]
        return -np.log(
            _softmax(scaled)[np.arange(len(labels)), labels].clip(1e-300)
        ).mean()

    return min(
        (
            (scale, bias)
            for scale in np.geomspace(0.25, 4, 17)
            for bias in np.linspace(-4, 4, 33)
        ),
        key=log_loss,
    )


def scan_licences(
    documents: DataFrame, model: LicenceModel, text: str = "text"
) -> DataFrame:
    """Add `findings` (per-paragraph licence matches) and `licences` (sorted confirmed families) to each document.

    A paragraph not classified as `unknown` produces one finding per family whose notice it contains. Each finding
    includes the paragraph's UTF-8 byte span and its template similarity, which determines whether it is `confirmed`.
    Only the top predicted family can be reported unconfirmed. "All rights reserved" next to a licence notice is
    treated as part of the copyright line. Null or empty text produces empty arrays. All rows are preserved, and
    existing columns with the output names are overwritten.
    """
    licences_expr = "sort_array(array_distinct(filter(findings, finding -> finding.confirmed).family))"
    return with_text_columns(documents, text, model.scan, FINDINGS_SCHEMA).withColumn(
        "licences", expr(licences_expr)
    )


def _hash_word_ngrams(texts: pa.Array) -> tuple[Lists, Lists]:
    """Return the word unigram and bigram hashes of each text, ignoring case and punctuation."""
    words = split_words(
        Lists.of_bytes(pc.utf8_lower(texts)), WORD_BYTE_CLASSES
    ).hashes()
    return words, words.holding(
        extend_hashes(words.values, np.roll(words.values, -1))
    ).where(words.begins_window(2))


def _sample_prose(
    documents: DataFrame, text: str, templates: LicenceTemplates, sample_size: int
) -> list[str]:
    """Hash-sample paragraphs of up to 2,000 characters from about `sample_size` texts, excluding licence notices."""
    stride = math.ceil(documents.count() / sample_size) or 1
    texts_df = documents.select(sanitize_text(text).alias("text")).where(
        pmod(xxhash64("text"), stride) == 0
    )
    paragraphs_df = texts_df.select(
        explode(split("text", PARAGRAPH_END_PATTERN)).alias("text")
    ).distinct()
    sample_df = (
        paragraphs_df.where("length(text) BETWEEN 1 AND 2000")
        .orderBy(F.hash("text"), "text")
        .limit(sample_size)
    )
    sample = sample_df.toArrow()["text"].combine_chunks()
    max_similarities = [
        templates.similarities(features).max()
        for features in templates.features(sample).each()
    ]
    return [
        paragraph
        for paragraph, similarity in zip(to_list(sample), max_similarities)
        if similarity < MIN_SIMILARITY / 2
    ]


def _augment_template(
    family: str, template: str, prose: list[str], rng: random.Random
) -> str:
    words = template.split()
    if len(words) > 3 and rng.random() < 0.5:
        del words[
            rng.choice([i for i, word in enumerate(words) if i == 0 or word.islower()])
        ]
    if family != UNKNOWN_FAMILY and rng.random() < 0.2:
        words.insert(0, COPYRIGHT_LINE)
    prefix, suffix = (
        " ".join(rng.choices(prose, k=rng.randrange(3))) if prose else ""
        for _ in range(2)
    )
    return " ".join([prefix, *words, suffix])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
