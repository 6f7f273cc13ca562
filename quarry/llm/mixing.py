"""Weight documents so that their domains reach target shares of all tokens.

Domains are known for the labelled documents only.  A classifier trained on those
predicts, for every document, how likely it belongs to each domain.  Documents
then count softly towards all domains, and projected gradient steps on a weighted
least-squares objective find a nonnegative rate per document such that the expected
tokens of every domain match the targets.  Most steps are taken on sums over groups of
like documents, the last few on the documents themselves; the driver sees only such sums.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import small_side
from quarry.llm.tables import read_corpus, stored

log = logging.getLogger(__name__)

#: Shares of all tokens that each domain should have.
TARGETS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def words_of(text: Column) -> Column:
    """The words between spaces, tabs and line ends."""
    text = F.coalesce(text, F.lit(""))
    for white in "\n\t\r":
        text = F.replace(text, F.lit(white), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def separate_words(text: Column) -> Column:
    """The lower-case words of a text apart from punctuation, so that a word counts the same at the end of a sentence."""
    return words_of(F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\s]++", " $0 ")))


def domain_of(quality: Column, toxic: Column) -> Column:
    """Toxic documents are a domain of their own; the others are good or poor."""
    return (F.when(toxic == 1, "toxic").when(quality == 1, "good").when(quality == 0, "poor"))


def predict_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text",
                    max_labelled: int = 10_000, features: int = 1 << 14) -> DataFrame:
    """One row per document: id, tokens, and ``posterior``, a probability per domain.

    ``labelled`` has the id column and ``domain``.  The classifier learns from at most
    ``max_labelled`` labelled documents, drawn by the hash of their id, so training does
    not grow with the corpus.  It reads only words that are tied to a domain beyond
    chance: with all words it would know the labelled documents by their rare words, and
    fail on others.  Without such words, or labelled documents of two domains or more,
    all documents get the shares of the labels (or equal shares without any).
    """
    # Every document has the empty word too, so there is always a vocabulary.
    words_and = lambda df, *more: df.select(*more, F.concat(separate_words(F.col(text_col)), F.array(F.lit(""))).alias("words"))
    drawn = (labelled.where(F.col("domain").isin(domains)).select(id_col, "domain").dropDuplicates([id_col])
             .orderBy(F.xxhash64(id_col), id_col).limit(max_labelled))
    code = F.array_position(F.lit(domains), F.col("domain")) - 1
    known = words_and(docs.select(id_col, text_col).join(F.broadcast(drawn), id_col), code.cast("double").alias("label"))
    known = stored(known, "labelled-documents")
    seen = {int(r["label"]): r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    if len(seen) > 1:
        words = CountVectorizer(inputCol="words", outputCol="found", vocabSize=features, binary=True,
                                minDF=float(min(5, *seen.values()))).fit(known)
        selector = UnivariateFeatureSelector(featuresCol="found", outputCol="counts", labelCol="label", selectionMode="fwe")
        selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(0.05)
        chosen = selector.fit(words.transform(known))
    if chosen is None or not chosen.selectedFeatures:
        shares = [seen.get(k, 0) / sum(seen.values()) if seen else 1 / len(domains) for k in range(len(domains))]
        return docs.select(id_col, count_words(F.col(text_col)).alias("tokens"), F.array(*map(F.lit, shares)).alias("posterior"))
    learner = LogisticRegression(featuresCol="counts", family="multinomial", regParam=0.01, maxIter=40)
    # Only the chosen words are looked up in the texts.
    vocabulary = words.vocabulary
    telling = CountVectorizerModel.from_vocabulary([vocabulary[i] for i in sorted(chosen.selectedFeatures)], "words", "counts", binary=True)
    model = learner.fit(telling.transform(known))
    scored = model.transform(telling.transform(words_and(docs, id_col, count_words(F.col(text_col)).alias("tokens"))))
    # Classes above the last one seen are unknown to the model and get no share.
    padded = F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), len(domains) - model.numClasses))
    return scored.select(id_col, "tokens", padded.alias("posterior"))


def likeliest(domains: list[str]) -> Column:
    return F.element_at(F.lit(domains), F.array_position("posterior", F.array_max("posterior")).cast("int"))


def grouped_alike(predicted: DataFrame, domains: int, kind: list[Column]) -> np.ndarray:
    """A row per group of documents with like posteriors and equal ``kind``: kind, tokens, and tokens by domain.

    Probabilities count as alike within a factor of 1.2, and below 0.0001, so the number of groups depends
    on the number of domains, not on the corpus.
    """
    share = [F.element_at("posterior", i + 1) for i in range(domains)]
    steps = [F.floor(4 * F.log2(F.greatest(p, F.lit(0.0001)))) for p in share]
    sums = predicted.groupBy(*[k.cast("double").alias(f"kind{i}") for i, k in enumerate(kind)], *[s.alias(f"step{i}") for i, s in enumerate(steps)]).agg(
        F.sum(F.col("tokens").cast("double")).alias("tokens"), *[F.sum(F.col("tokens") * p).alias(f"tokens{i}") for i, p in enumerate(share)])
    rows = sums.where("tokens > 0").drop(*[f"step{i}" for i in range(domains)]).collect()
    return np.array(rows, float).reshape(-1, len(kind) + 1 + domains)


def balance(look: Callable, pull: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """The pull that leaves nothing to balance, and its totals, by Newton steps from ``pull``.

    ``look`` gives the totals, the rest and the second moments for a pull.  A step is halved until the rest shrinks.
    """
    totals, rest, moments = look(pull, weight)
    while (size := np.linalg.norm(rest)) > 1e-6:
        move = np.linalg.solve(moments + weight * np.eye(len(pull)), rest)
        found = look(pull + move, weight)
        while np.linalg.norm(found[1]) >= size and np.abs(move).max() > 1e-6:
            move = move / 2
            found = look(pull + move, weight)
        if np.linalg.norm(found[1]) >= size:  # as near as numbers allow
            break
        pull, (totals, rest, moments) = pull + move, found
    return pull, totals


def fit_rates(predicted: DataFrame, targets: dict[str, float], budget: float | None = None, evenness: float = 1e-6,
              whole: str | None = None) -> tuple[Column, np.ndarray]:
    """A rate per document as an expression over ``posterior``, and the domains' expected token totals.

    ``targets`` are shares of the token budget, by default all tokens of the corpus.  The rates
    minimise the squared mismatch of the domains; ``evenness`` weighs how far rates may leave 1 for that, and makes
    the solution unique.  A document's rate is 1 less its posterior-weighted share of a pull per domain, projected
    onto the rates allowed: 0 or more, 1 or more if it most likely belongs to the domain ``whole``, and 0 if
    its likeliest domain has the target 0.  Each step follows the gradient of the mismatch, scaled by the second
    moments of the documents whose rates are free to move.

    Most steps are taken on groups of like documents, which one pass over the corpus sums up.  Larger weights of
    evenness come first there: their solutions lie close to each other and are quickly found.  The last steps look at every document.
    """
    k = range(len(targets))
    domain, tokens = [F.element_at("posterior", i + 1) for i in k], F.col("tokens").cast("double")
    name = likeliest(list(targets))
    unwanted = name.isin([n for n, target in targets.items() if target == 0])
    least = F.when(name == F.lit(whole), 1.0).otherwise(0.0)
    groups = grouped_alike(predicted, len(targets), [unwanted, least])
    total = groups[:, 2].sum()
    goal = np.array(list(targets.values())) / sum(targets.values()) * (1.0 if budget is None or not total else budget / total)

    def moved(pull: np.ndarray) -> Column:
        return F.lit(1.0) - sum((domain[i] * float(pull[i]) for i in k), F.lit(0.0))

    def rate(pull: np.ndarray) -> Column:
        return F.when(unwanted, 0.0).otherwise(F.greatest(least, moved(pull)))

    def look(pull: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Totals, what is left to balance, and second moments of the free documents, as shares of all tokens."""
        free = F.when(~unwanted & (moved(pull) >= least), tokens).otherwise(0.0)
        sums = predicted.agg(*[F.sum(tokens * d * rate(pull)) for d in domain], *[F.sum(free * a * b) for a in domain for b in domain]).first()
        found = np.array([v or 0.0 for v in sums]) / total
        return found[:len(goal)], found[:len(goal)] - goal - weight * pull, found[len(goal):].reshape(len(goal), -1)

    def look_at_groups(pull: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same with each group taken for one document."""
        barred, lowest, size, parts = groups[:, 0] > 0, groups[:, 1], groups[:, 2], groups[:, 3:]
        wish = 1 - parts @ pull / size
        totals = np.where(barred, 0, np.maximum(lowest, wish)) @ parts / total
        free = parts[~barred & (wish >= lowest)]
        return totals, totals - goal - weight * pull, free.T @ (free / size[~barred & (wish >= lowest), None]) / total

    pull = np.zeros(len(goal))
    if not total:
        return rate(pull), pull
    for weight in (1000 * evenness, 100 * evenness, 10 * evenness, evenness):
        pull, _ = balance(look_at_groups, pull, weight)
    pull, totals = balance(look, pull, evenness)
    return rate(pull), totals * total


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, unrepeated: bool = False,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, tokens, posterior, domain (the likeliest), rate.

    A rate is the number of times a document should be used on average.  With
    ``unrepeated`` the token budget shrinks until the domain with the largest target fits
    it with each document used about once, and no document of this domain gets less.
    NULL and empty texts have no tokens; they get a rate like any other document.
    """
    domains = list(targets)
    predicted = stored(predict_domains(docs, labelled, domains, id_col, text_col), "domain-posteriors")
    budget = main = None
    if unrepeated:
        main = max(domains, key=targets.get)
        used = F.col("tokens") * F.element_at("posterior", domains.index(main) + 1)
        budget = (predicted.agg(F.sum(used)).first()[0] or 0.0) * sum(targets.values()) / targets[main]
    rate, totals = fit_rates(predicted, targets, budget, whole=main)
    log.info("expected shares of all tokens: %s", dict(zip(domains, (totals / max(totals.sum(), 1)).round(4).tolist())))
    return predicted.select(id_col, "tokens", "posterior", likeliest(domains).alias("domain"), rate.alias("rate"))


def draw_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` drawn by their rates, none twice: a rate of 1 or more keeps a document, a lower one is its chance.

    The draw follows the hash of the id, so a repeated run keeps the same documents.
    """
    rates = mix_documents(docs, labelled, targets, True, id_col, text_col)
    chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)
    dropped = stored(rates.where(F.col("rate") <= chance).select(id_col).distinct(), "undrawn-documents")
    return docs.join(small_side(dropped), id_col, "left_anti").select(docs.columns)


def labelled_domains(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).alias("domain")).where("domain is not null")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate of every document for the target shares of good, poor and toxic text."""
    return mix_documents(read_corpus(spark, data_dir, "documents"), labelled_domains(read_corpus(spark, data_dir, "labels")))
