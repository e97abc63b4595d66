"""Jobs for searching, maintaining and summarising the wine list."""
