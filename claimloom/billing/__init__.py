"""Jobs for insurer billing and financial close."""
