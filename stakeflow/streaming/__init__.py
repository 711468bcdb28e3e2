"""Structured Streaming jobs over arriving ledger rows.

Every job keeps its progress in a checkpoint folder, so a restarted query
resumes from the last committed micro-batch, and writes each micro-batch to a
folder named by its batch id, so a replayed batch neither loses nor repeats
rows. Batches are folded into a base table every few batches (partial sums
added up, output and spend changes resolved), so writes cost the batch and
reads scan one base plus a few small folders.
"""
