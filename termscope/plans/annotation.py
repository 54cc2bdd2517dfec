"""Annotation jobs: raw posts to sentences, tokens, corrections, lemmas,
clean tokens, word vectors, entity tags and chunks, and the token strings
that scoring reads.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termscope.operators import annotate as A
from termscope.sources.tables import Tables


Rule = Callable[[DataFrame], DataFrame]

TOKEN_COLS = ["content_index", "sentence_id", "token_pos", "begin_pos", "end_pos"]

# The stages in their order, with the columns that later stages read from each.
STAGES = {
    "documents": ["content_index", "text"],
    "sentences": ["content_index", "sentence_id", "begin_pos", "end_pos", "sentence"],
    "tokens": [*TOKEN_COLS, "token"],
    "spelling": [*TOKEN_COLS, "token", "checked"],
    "lemmas": [*TOKEN_COLS, "token", "checked", "lemma"],
    "normalization": [*TOKEN_COLS, "token", "checked", "lemma", "normal"],
    "stop_words": [*TOKEN_COLS, "token", "checked", "lemma", "normal", "is_clean"],
    "vectors": [*TOKEN_COLS, "normal", "embedding", "is_oov"],
    "tags": [*TOKEN_COLS, "normal", "tag"],
    "chunks": ["content_index", "chunk_id", "sentence_id", "entity", "begin_pos", "end_pos", "chunk"],
}


class Annotator:
    """The ten annotation stages over a content table, built lazily stage by stage.

    content must have content_index and content. Each method extends the plan of
    the previous stage; nothing runs until a result is used.

    stages replaces any stage by the caller's own rule: a function that gets the
    rows which the stage would get, and returns rows with at least the stage's
    columns in STAGES. All later stages work on these rows. Rules for "vectors"
    and "tags" get clean tokens only; the rule for "documents" gets content_index
    and content; the rule for "chunks" gets the tagged tokens.
    """

    def __init__(self, tables: Tables, content: DataFrame | None = None,
                 abbreviations: Sequence[str] = (), protected: DataFrame | None = None,
                 stages: Mapping[str, Rule] | None = None):
        self.t = tables
        self.content = content if content is not None else tables.doc_content
        self.abbreviations = tuple(abbreviations)
        self.protected = protected
        self.stages = dict(stages or {})
        if unknown := set(self.stages) - set(STAGES):
            raise ValueError(f"no such stage: {sorted(unknown)}; stages are {list(STAGES)}")
        self._docs = None

    def _run(self, stage: str, rows: DataFrame, usual: Rule) -> DataFrame:
        if stage not in self.stages:
            return usual(rows)
        out = self.stages[stage](rows)
        if lacking := [c for c in STAGES[stage] if c not in out.columns]:
            raise ValueError(f"the rule for stage {stage} must return the column(s) {lacking}")
        return out

    def _run_on_clean(self, stage: str, rows: DataFrame, usual: Rule, clean_only: bool) -> DataFrame:
        """A stage whose own rule sees clean tokens only. The others keep null in its columns, or go."""
        if stage not in self.stages:
            return usual(rows)
        out = self._run(stage, rows.where("is_clean"), usual)
        return out if clean_only else out.unionByName(rows.where("NOT is_clean"), allowMissingColumns=True)

    @property
    def docs(self) -> DataFrame:
        if self._docs is None:
            self._docs = self._run("documents", self.content.select("content_index", "content"), A.documents)
        return self._docs

    def sentences(self) -> DataFrame:
        return self._run("sentences", self.docs, lambda rows: A.sentences(rows, self.abbreviations))

    def tokens(self) -> DataFrame:
        return self._run("tokens", self.sentences(), A.tokenize)

    def checked(self) -> DataFrame:
        return self._run("spelling", self.tokens(), lambda rows: A.correct_spelling(
            rows, self.t.spell_vocab, self.t.word_bigrams, self.protected))

    def lemmas(self) -> DataFrame:
        return self._run("lemmas", self.checked(), lambda rows: A.lemmatize(rows, self.t.lemma_forms))

    def normals(self) -> DataFrame:
        """All tokens with normal (null when normalization leaves nothing)."""
        return self._run("normalization", self.lemmas(), A.normalize)

    def marked(self) -> DataFrame:
        """All tokens with is_clean."""
        return self._run("stop_words", self.normals(), lambda rows: A.mark_stop_words(rows, self.t.stop_list))

    def clean(self) -> DataFrame:
        return self.marked().where(F.col("is_clean"))

    def embedded(self) -> DataFrame:
        return self._run_on_clean("vectors", self.marked(), lambda rows: A.embed(rows, self.t.word_vectors), False)

    def tagged(self, base: DataFrame | None = None, clean_only: bool = False) -> DataFrame:
        """All tokens with tag. clean_only lets a rule of the caller's own leave out the others, which have no tag."""
        return self._run_on_clean("tags", self.marked() if base is None else base,
                                  lambda rows: A.tag_entities(rows, self.t.entity_phrases), clean_only)

    def chunks(self, tagged: DataFrame | None = None) -> DataFrame:
        return self._run("chunks", self.tagged(clean_only=True) if tagged is None else tagged,
                         lambda rows: A.chunk_entities(rows, self.docs))

    def clean_strings(self) -> DataFrame:
        return A.clean_strings(self.clean(), self.docs)


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post as a document span covering its whole text."""
    return A.document_spans(Tables(spark, tables_dir).doc_content)


def sentence_split(spark: SparkSession, tables_dir: str, abbreviations: Sequence[str] = ()) -> DataFrame:
    """Sentences of every post with their offsets; none ends after an abbreviation and its full stop."""
    return Annotator(Tables(spark, tables_dir), abbreviations=abbreviations).sentences()


def tokenize_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every sentence with positions and offsets."""
    return Annotator(Tables(spark, tables_dir)).tokens()


def spell_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its in-context spelling correction."""
    return Annotator(Tables(spark, tables_dir)).checked().select(*TOKEN_COLS, "token", "checked")


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its lemma."""
    return Annotator(Tables(spark, tables_dir)).lemmas().select(*TOKEN_COLS, "token", "checked", "lemma")


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens whose lemma keeps letters or '+', with the stripped form."""
    return (Annotator(Tables(spark, tables_dir)).normals().where(F.col("normal").isNotNull())
            .select(*TOKEN_COLS, "token", "lemma", "normal"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean tokens of every sentence."""
    return Annotator(Tables(spark, tables_dir)).clean().select(*TOKEN_COLS, "token", "normal")


def token_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean token with its word vector and an out-of-vocabulary flag."""
    return (Annotator(Tables(spark, tables_dir)).embedded().where(F.col("is_clean"))
            .select("content_index", "sentence_id", "token_pos", "normal", "embedding", "is_oov"))


def entity_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IOB entity tags of the clean tokens."""
    return (Annotator(Tables(spark, tables_dir)).tagged().where(F.col("is_clean"))
            .select(*TOKEN_COLS, "normal", "tag"))


def entity_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity chunks with their original text."""
    return Annotator(Tables(spark, tables_dir)).chunks()


def marker_tags(clean: DataFrame) -> DataFrame:
    """Tags for receptor and gene markers: every clean token with a plus sign is one."""
    return clean.withColumn("tag", F.when(F.contains("normal", F.lit("+")), "B-Marker").otherwise("O"))


def custom_tagger_chunks(spark: SparkSession, tables_dir: str, tagger: Rule = marker_tags) -> DataFrame:
    """Entity chunks from the caller's own tagger in place of the phrase dictionary, by default one for markers."""
    return Annotator(Tables(spark, tables_dir), stages={"tags": tagger}).chunks()


def clean_token_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's clean tokens as one space-separated string."""
    return Annotator(Tables(spark, tables_dir)).clean_strings()


def annotated_documents(ann: Annotator) -> DataFrame:
    """One nested row per document with all ten stages.

    The sentence, token and chunk arrays of a document are assembled without
    another shuffle. Tokens are annotated once for their array and once for the
    chunks: saved with their word vectors, they would take many times the disk
    that the texts do.
    """
    rows = ann.tagged(ann.embedded())
    token_struct = F.struct("sentence_id", "token_pos", "begin_pos", "end_pos", "token", "checked", "lemma",
                            "normal", "is_clean", "embedding", "is_oov", "tag")
    tok = (rows.groupBy("content_index")
           .agg(F.array_sort(F.collect_list(token_struct)).alias("tokens"),
                F.array_sort(F.collect_list(F.when(F.col("is_clean"), F.struct("sentence_id", "token_pos", "normal"))))
                .alias("_clean")))
    sents = (ann.sentences().groupBy("content_index")
             .agg(F.array_sort(F.collect_list(F.struct("sentence_id", "begin_pos", "end_pos", "sentence")))
                  .alias("sentences")))
    chunks = (ann.chunks(rows).groupBy("content_index")
              .agg(F.array_sort(F.collect_list(F.struct("chunk_id", "sentence_id", "entity", "begin_pos",
                                                        "end_pos", "chunk"))).alias("chunks")))
    sent_type = "array<struct<sentence_id:int,begin_pos:int,end_pos:int,sentence:string>>"
    tok_type = ("array<struct<sentence_id:int,token_pos:int,begin_pos:int,end_pos:int,token:string,"
                "checked:string,lemma:string,normal:string,is_clean:boolean,embedding:array<float>,"
                "is_oov:boolean,tag:string>>")
    chunk_type = "array<struct<chunk_id:int,sentence_id:int,entity:string,begin_pos:int,end_pos:int,chunk:string>>"
    out = (ann.docs.join(sents, "content_index", "left").join(tok, "content_index", "left")
           .join(chunks, "content_index", "left"))
    return out.select(
        "content_index", "text",
        F.coalesce("sentences", F.array().cast(sent_type)).alias("sentences"),
        F.coalesce("tokens", F.array().cast(tok_type)).alias("tokens"),
        F.coalesce("chunks", F.array().cast(chunk_type)).alias("chunks"),
        F.coalesce(F.array_join(F.transform("_clean", lambda s: s["normal"]), " "), F.lit("")).alias("clean_tokens"))


def annotate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ten annotation stages, one nested row per post."""
    return annotated_documents(Annotator(Tables(spark, tables_dir)))


def id_range(content: DataFrame, low: int, high: int) -> DataFrame:
    """Rows with low <= content_index < high (half-open; pushed down to the scan)."""
    return content.where((F.col("content_index") >= F.lit(low)) & (F.col("content_index") < F.lit(high)))


def annotate_range(tables: Tables, low: int, high: int) -> DataFrame:
    """clean_token_strings for the documents of [low, high) only."""
    return Annotator(tables, id_range(tables.doc_content, low, high)).clean_strings()


def annotate_id_range(spark: SparkSession, tables_dir: str, low: int | None = None,
                      high: int | None = None) -> DataFrame:
    """Clean token strings of one half-open id range (by default the first 5,000-id batch)."""
    t = Tables(spark, tables_dir)
    if low is None:
        low = t.doc_content.agg(F.min("content_index")).first()[0] or 0
    if high is None:
        high = low + 5000
    return annotate_range(t, low, high)


def batch_train_concat(spark: SparkSession, tables_dir: str, size: int = 10000) -> DataFrame:
    """Annotate the corpus range by range and concatenate the results.

    Ranges are [low + i*size, low + (i+1)*size) from the smallest id. A
    document's annotation does not depend on other documents, so all ranges
    run as one plan and each row carries its range's lower bound; the result
    equals annotating each range alone and concatenating, without one plan
    per range.
    """
    t = Tables(spark, tables_dir)
    low = t.doc_content.select(F.min("content_index")).scalar()
    strings = Annotator(t).clean_strings()
    range_low = low + F.floor((F.col("content_index") - low) / F.lit(size)) * F.lit(size)
    return strings.select(range_low.cast("long").alias("range_low"), "content_index", "clean_tokens")
