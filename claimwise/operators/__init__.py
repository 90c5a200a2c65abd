"""DataFrame -> DataFrame building blocks: cleaners, reference loaders, rankings,
pair weights, quality profiles, current-state upserts, group quantiles, sketches,
graph components and type-2 history."""
