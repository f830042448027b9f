"""Jobs that prepare text for training language models: cleaning, deduplication,
decontamination, tokenization, packing, chat formatting and scoring."""
