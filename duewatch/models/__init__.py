"""Models trained on the delivery history: late risk, file sizes and weekly delivery patterns."""
