"""A toxicity classifier trained with weak supervision.

1. Labeling functions come from curated lexicons, patterns, and lexicons induced from labeled data.
2. They vote on every document, and a label model estimates their reliability.
3. A logistic regression on words and stems is trained on the label model's posteriors. It also
   generalizes to terms that no labeling function covers.

The approach is from Ratner et al., "Snorkel: Rapid Training Data Creation with Weak Supervision"
(VLDB 2017). A term is a lowercase word, a word prefix such as `idio*`, or a pattern name.
"""

import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import filterfalse
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.llm.batches import map_texts
from skillboard.llm.documents import text_or_empty, with_struct_fields
from skillboard.llm.label_model import LabelModel, fit_label_model
from skillboard.sources.scratch import save

# Abusive English words, by category.
LEXICONS = {
    "insults": "clown dumbass fool idiot idiots imbecile jerk loser losers moron morons stupid",
    "contempt": "disgusting filth garbage parasite pathetic scum subhuman trash vermin worthless",
    "profanity": "asshole bastard bitch bullshit crap fuck fucking piss prick shit",
    "violence": "behead exterminate kys lynch slaughter strangle",
}
# Phrases that often indicate abuse, in RE2 syntax.
PATTERNS = {
    "<name-calling>": r"(?i)\byou(?:'re| are) (?:such|nothing but|just) an?\b",
    "<dismissal>": r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b",
    "<threat>": r"(?i)\b(?:kill yourself|(?:will|'ll|gonna) (?:kill|hurt|destroy) you)\b",
    "<masked-word>": r"(?i)\b[a-z]{1,2}\*{2,}[a-z]{1,3}\b",
}
_INDUCED_LEXICONS = 8
_NUM_TOXIC_CLASSES = 4
_STEM_LENGTHS = (4, 5, 6, 7)
_PREFIX_LENGTH = min(_STEM_LENGTHS)
_MAX_TERMS = 20_000
# Minimum log-likelihood ratio for a term: about four toxic documents and no clean ones.
_MIN_EVIDENCE = 7.0
_TERMS_PER_EXAMPLE = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over terms, plus the labeling functions and label model behind it."""

    weights: Mapping[str, float]
    intercept: float
    voters: Mapping[str, frozenset[str]]
    label_model: LabelModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity `score` between 0 and 1, computed from each row's `text` alone.

        Null or empty text gets the same score as any text with no vocabulary terms.
        """
        weights, intercept = self.weights, self.intercept

        def predict_probability(terms: set[str]) -> float:
            log_odds = intercept + math.fsum(weights[term] for term in terms)
            return (1 + math.tanh(log_odds / 2)) / 2

        score = _map_terms(predict_probability, "double", weights)
        return with_struct_fields(docs, F.struct(score.alias("score")))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 30_000,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity classifier. The label model is fitted on the votes for all documents.

    Labels that are null, lack an ID or match no document are ignored. If an ID has several labels,
    the maximum is used. With no labels, training uses only the curated labeling functions. Texts
    are deduplicated before selecting terms and fitting weights.

    Args:
        docs: The documents.
        labels: Rows of `doc_id` and `toxic`, which is 0 or 1.
        max_labels: The size of the random sample of labels that lexicons are induced from.
        max_examples: The expected size of the random sample that the classifier is fitted on.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    valid_labels = labels.select(
        "doc_id", (F.col("toxic") > 0).cast("int").alias("label")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = save(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels), "labels"
    )
    labeled = texts.join(F.broadcast(sampled_labels), "doc_id", "left")

    seed_examples = save(
        _deduplicate_texts(labeled.dropna(subset="label")), "labelled-texts"
    )
    labeling_functions = _build_labeling_functions(
        _select_discriminative_terms(seed_examples)
    )
    lexicons = list(labeling_functions.values())
    lexicon_terms = frozenset().union(*lexicons)

    def encode_votes(terms: set[str]) -> int:
        return sum(1 << bit for bit, lexicon in enumerate(lexicons) if terms & lexicon)

    votes = labeled.select(
        _map_terms(encode_votes, "long", lexicon_terms).alias("votes"), "label"
    )
    label_model = fit_label_model(votes, len(labeling_functions), _NUM_TOXIC_CLASSES)

    posteriors = label_model.posterior(np.arange(2 ** len(labeling_functions)))
    posterior = _map_terms(
        lambda terms: posteriors[encode_votes(terms)], "double", lexicon_terms
    )
    soft_label = F.coalesce("belief", posterior)
    is_sampled = F.pmod(F.xxhash64("text"), F.lit(max(1, texts.count()))) < max_examples
    sample = _deduplicate_texts(labeled.filter(is_sampled)).withColumn(
        "belief", soft_label
    )
    examples = save(sample, "weakly-labelled-texts")
    vocabulary = lexicon_terms.union(_select_discriminative_terms(examples))
    return ToxicityModel(
        *_fit_classifier(examples, vocabulary), labeling_functions, label_model
    )


def _deduplicate_texts(labeled: DataFrame) -> DataFrame:
    """Return one row per `text`, with its mean label as `belief` (null if unlabeled)."""
    return labeled.groupBy("text").agg(F.avg("label").alias("belief"))


def _build_labeling_functions(
    induced_terms: Sequence[str],
) -> dict[str, frozenset[str]]:
    """Return the terms of each labeling function, keyed by name.

    Induced terms are hash-partitioned, so each induced lexicon covers every language. Curated
    terms are excluded. Otherwise, abstentions by the induced lexicons would count against curated
    words that happen to be missing from the labeled texts.
    """
    lexicons = {name: frozenset(words.split()) for name, words in LEXICONS.items()}
    lexicons |= {name: frozenset([name]) for name in PATTERNS}
    new_terms = set(induced_terms).difference(*_term_sets(list(LEXICONS.values())))
    for bucket in range(_INDUCED_LEXICONS):
        terms = (
            term
            for term in new_terms
            if zlib.crc32(term.encode()) % _INDUCED_LEXICONS == bucket
        )
        lexicons[f"induced-{bucket}"] = frozenset(terms)
    return lexicons


def _select_discriminative_terms(examples: DataFrame) -> list[str]:
    """Return up to _MAX_TERMS terms that are predictive of a high `belief`."""
    total_count, toxic_count = examples.agg(F.count("*"), F.sum("belief")).first()
    prior = ((toxic_count or 0) + 0.5) / (total_count + 1)
    rate = F.least(F.col("share"), F.lit(1 - 1e-9))
    kl_divergence = rate * F.log(rate / prior) + (1 - rate) * F.log(
        (1 - rate) / (1 - prior)
    )
    term_scores = dict(
        examples.select(
            F.explode(_map_terms(list, "array<string>")).alias("term"), "belief"
        )
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.avg("belief").alias("share"))
        .filter(F.col("share") > (1 + prior) / 2)
        .select("term", F.round(F.col("texts") * kl_divergence, 6).alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .take(_MAX_TERMS)
    )

    # Near-duplicates of one toxic text make all of its rare words look toxic, so a term must also
    # be among the top-scoring terms of at least one text.
    def get_top_terms(terms: set[str]) -> list[str]:
        return sorted(terms, key=lambda term: (-term_scores[term], term))[
            :_TERMS_PER_EXAMPLE
        ]

    top_terms = F.explode(_map_terms(get_top_terms, "array<string>", term_scores))
    selected_terms = examples.filter(F.col("belief") > 0.5).select(top_terms).distinct()
    return sorted(term for (term,) in selected_terms.collect())


def _fit_classifier(
    examples: DataFrame, terms: frozenset[str]
) -> tuple[dict[str, float], float]:
    """Fit a logistic regression on soft labels and return its term weights and intercept.

    To minimize the expected loss, each text appears under both labels, weighted by its `belief`.
    """
    matched_terms = _map_terms(sorted, "array<string>", terms)
    both_labels = F.stack(
        F.lit(2), F.lit(1.0), "belief", F.lit(0.0), 1 - F.col("belief")
    )
    weighted = examples.select(matched_terms.alias("terms"), "belief").select(
        "terms", both_labels.alias("label", "weight")
    )
    training = save(
        weighted.groupBy("terms", "label").agg(F.sum("weight").alias("weight")),
        "features",
    )
    (total_weight,) = training.agg(F.sum("weight")).first()
    if not total_weight:
        return {}, -math.inf
    vocabulary = sorted(terms)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=0.1 / total_weight,
        standardization=False,
        maxIter=40,
    )
    model = regression.fit(vectorizer.transform(training))
    weights = zip(vocabulary, model.coefficients.toArray().tolist(), strict=True)
    return {term: weight for term, weight in weights if weight}, model.intercept


def _map_terms(
    func: Callable[[set[str]], Any],
    result_type: str,
    vocabulary: Iterable[str] | None = None,
) -> Column:
    """Apply `func` to the terms of each row's `text`, restricted to `vocabulary` if given."""
    vocab_set = None if vocabulary is None else frozenset(vocabulary)

    def make_batch_mapper() -> Callable[[list[str]], list]:
        if vocab_set is None:
            return lambda texts: list(map(func, _term_sets(texts)))
        prefixes = {term[:_PREFIX_LENGTH] for term in vocab_set}
        return lambda texts: [
            func(terms & vocab_set) for terms in _term_sets(texts, prefixes)
        ]

    return map_texts(text_or_empty(), make_batch_mapper, result_type)


def _term_sets(
    texts: list[str], prefixes: set[str] | None = None
) -> Iterator[set[str]]:
    """Yield the terms of each text. If `prefixes` is given, skip words that match none of them."""
    column = pa.array(texts, pa.string())
    matches = {
        name: pc.match_substring_regex(column, pattern).to_pylist()
        for name, pattern in PATTERNS.items()
    }
    for row, text in enumerate(texts):
        # str.split is much faster than a regex, so use the regex only on words with punctuation.
        words = set(text.lower().split())
        punctuated = list(filterfalse(str.isalnum, words))
        words.difference_update(punctuated)
        words.update(re.findall(r"\w+", " ".join(punctuated)))
        if prefixes is not None:
            words = {word for word in words if word[:_PREFIX_LENGTH] in prefixes}
        stems = {
            word[:n] + "*" for n in _STEM_LENGTHS for word in words if len(word) >= n
        }
        yield words.union(
            stems, (name for name, matched in matches.items() if matched[row])
        )
