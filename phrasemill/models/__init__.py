"""Models trained on text: sentiment, ratings, authorship, themes and topics."""
