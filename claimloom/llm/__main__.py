"""Run a corpus job from the command line."""

from claimloom.cli import main
from claimloom.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.quality_rule_verdicts,
    queries.simhash_classes,
    queries.repeated_passages,
    queries.bpe_round_trip,
    queries.section_tokens,
    queries.packed_pieces,
    queries.wavelet_shard_contents,
    queries.embedding_neighbours,
)

if __name__ == "__main__":
    main(jobs=JOBS)
