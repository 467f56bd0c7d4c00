"""Operations on text corpora for language-model training.

token_counts    tokens of each text by a compiled transducer
toxicity        scores from the nearest labelled examples
main_text       the article of a web page
mixing          sources mixed to target weights
repeats         passages that earlier documents already hold
near_copies     groups of nearly equal documents
exact_copies    equal texts, by a digest index kept between runs
sharding        groups packed into shards of equal load
spot_signatures fingerprints from the words that follow common ones
packing         documents packed into sequences of a fixed length
token_alignment tokens of two tokenizers linked where their bytes overlap
manifest        Merkle trees over all rows, with a proof for each
url_templates   web addresses judged by the templates that they follow

`jobs` applies each to a folder of tables.
"""
