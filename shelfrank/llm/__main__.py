"""Command-line interface for the corpus jobs: ``python -m shelfrank.llm JOB --data-dir ...``."""

from shelfrank import cli
from shelfrank.llm import jobs

OPTION_HELP = {
    "data_dir": "the folder with the input tables",
    "output_dir": "a new folder for the files; without it, they do not outlast the job",
    "tokenizer_dir": "the folder with the vocabulary files; by default $TOKENIZER_DIR",
    "index_dir": "where the digests of earlier runs are kept, and this run's are added",
    "model_file": "the stored language models; they are learned and written if it is missing",
    "shard_bytes": "the most text that a shard may hold",
    "budget_share": "the share of the documents that goes into the mix",
}

if __name__ == "__main__":
    cli.main(
        parser=cli.build_job_parser(
            "shelfrank.llm", cli.collect_jobs([jobs]), OPTION_HELP
        )
    )
