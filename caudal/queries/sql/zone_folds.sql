-- The master with each zone's fold for cross-validation.
-- uses: build_master
SELECT *, (('0x' || md5(alcaldia)[:8])::BIGINT % 5)::INT AS fold FROM build_master
