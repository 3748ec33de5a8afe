"""Fixtures for vocabularies, reference encoders and sample documents."""

import pytest
import tiktoken
from tokenizers import Tokenizer

from starcast.llm.bpe import Vocabulary
from starcast.llm.corpus import Corpus
from starcast.llm.tokenizing import resolve_tokenizer_file


@pytest.fixture(scope="session")
def sample_texts(spark, small_dir):
    return dict(Corpus(spark, small_dir).documents.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="session")
def tiktoken_encode(vocabulary):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = dict(vocabulary.ranks)
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def whole_text_encoder():
    """Return a factory for encoders that apply the named tokenizer without chunking the text."""

    def make_encoder(name):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_file(name))
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return make_encoder
