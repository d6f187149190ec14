"""Batch jobs that write their results to paths.

Each output is a directory of part files that form one logical file when read in filename order.
"""
