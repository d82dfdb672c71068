"""Exact Gaussian likelihood, fitting and forecasting of a zero-mean ARMA(1,1).

Model: ``x[t] = phi * x[t-1] + e[t] + theta * e[t-1]``, ``e ~ N(0, sigma2)``,
stationary and invertible (both coefficients inside (-1, 1)). Observations are
treated as consecutive, whatever their dates.

The innovations algorithm (Brockwell and Davis, Time Series: Theory and Methods,
section 5.3) gives the one-step predictions ``m`` and their variance ratios ``r``
in one pass:

    start   m = 0,  r = (1 + 2 phi theta + theta^2) / (1 - phi^2),  S = 0,  L = 0
    each x  v = x - m;  S += v^2 / r;  L += ln r;  m = phi x + (theta / r) v;
            r = 1 + theta^2 - theta^2 / r
    finish  sigma2 = S / n,  loglik = -(n / 2) (ln(2 pi sigma2) + 1) - L / 2

so a fitted model is summarised by ``phi, theta, sigma2`` and the end state
``m`` (next mean) and ``r`` (next variance over sigma2). ``innovations``
evaluates the recursion for many candidate coefficient pairs at once with array
operations; ``innovations_scalar`` is the plain loop for one pair. Fits use ``ridge_loglik``, which
needs one pass over the series per theta and none per phi. These kernels
run inside Spark tasks on one series at a time; the series is bounded by the
training window.
"""

from __future__ import annotations

import math

import numpy as np

# Normal quantile for a two-sided 80% interval (alpha = 0.2).
Z_80 = 1.2815515655446
# Coefficients are searched up to here: nearer to 1 the likelihood no longer changes noticeably.
BOUND = 1 - 1e-9
#: The same bound on the scale artanh(coefficient), on which the search moves.
EDGE = math.atanh(BOUND) - 1e-9
MIN_OBS = 10


def settle_steps(phi: np.ndarray, theta: np.ndarray, n: int) -> np.ndarray:
    """Per candidate, the first step t (at most n) from which d_t = r_t - 1 stays below 1e-17.

    ``d_t <= d_0 theta^(2t)``, so ``t = ceil(ln(1e-17 / d_0) / ln(theta^2))`` suffices.
    """
    t2 = theta * theta
    d0 = (phi + theta) ** 2 / (1.0 - phi * phi)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        needed = np.where((d0 > 1e-17) & (t2 > 0),
                          np.ceil(np.log(1e-17 / d0) / np.log(np.minimum(t2, 1 - 1e-16))), 1)
        needed = np.where(np.isnan(needed), 1, needed)
    return np.clip(needed, 1, n).astype(np.int64)


def variance_ratios(phi: np.ndarray, theta: np.ndarray, n: int) -> np.ndarray:
    """d_t = r_t - 1 for t = 0 .. c, shape (K, c + 1), where d_t is below 1e-17 for every t > c.

    ``r_t = 1 + theta^2 - theta^2 / r_(t-1)`` reads ``d_t = theta^2 d_(t-1) / (1 + d_(t-1))``
    with ``d_0 = (phi + theta)^2 / (1 - phi^2)``. Its reciprocal is linear,
    ``1/d_t = (1/d_(t-1) + 1) / theta^2``, which gives the closed form
    ``d_t = d_0 theta^(2t) / (1 + d_0 (1 + theta^2 + ... + theta^(2(t-1))))``,
    evaluated for all t at once up to the step where every candidate has
    converged. The powers come from one exponential each and the geometric sum
    from its closed form ``(1 - theta^(2t)) / (1 - theta^2)``.
    """
    t2 = (theta * theta)[:, None]
    d0 = ((phi + theta) ** 2 / (1.0 - phi * phi))[:, None]
    c = int(settle_steps(phi, theta, n).max(initial=1))
    t = np.arange(c + 1, dtype=float)
    zero = t2[:, 0] == 0
    log_t2 = np.log(np.where(zero[:, None], 0.5, np.minimum(t2, 1 - 1e-16)))
    scaled = t * log_t2
    powers = np.exp(scaled)
    partial = np.expm1(scaled) / np.expm1(log_t2)
    if zero.any():
        powers[zero] = t == 0
        partial[zero] = t > 0
    return d0 * powers / (1.0 + d0 * partial)


def linear_scan(a: np.ndarray, b: np.ndarray, block: int = 32) -> np.ndarray:
    """Solve y_(t+1) = a_t y_t + b_t from y_0 = 0 for every row; returns y_0 .. y_T.

    Within a block of steps the solution is closed-form with running products
    and sums; blocks are chained one after another. Coefficients are bounded by
    1 in magnitude, and tiny ones are floored so the running product stays
    representable inside a block: blocks are as long as the smallest coefficient
    allows while that product stays above 1e-250, and at least ``block`` steps.
    """
    k, n = a.shape
    if a.size:
        magnitude = np.abs(a)
        smallest = float(magnitude.min())
        if smallest < 1e-8:
            a = np.where(magnitude < 1e-8, np.copysign(1e-8, a), a)
            smallest = 1e-8
        reach = n if smallest >= 1.0 else int(575.0 / -math.log(smallest))
        block = max(block, min(n, reach))
    y = np.empty((k, n + 1))
    y[:, 0] = 0.0
    prev = np.zeros(k)
    for start in range(0, n, block):
        stop = min(start + block, n)
        prod = np.cumprod(a[:, start:stop], axis=1)
        acc = np.cumsum(b[:, start:stop] / prod, axis=1)
        vals = prod * (prev[:, None] + acc)
        y[:, start + 1:stop + 1] = vals
        prev = vals[:, -1]
    return y


# Candidates are handled in groups by how soon their variance ratio settles, so
# the per-step ratio arrays of fast-settling candidates stay short.
SETTLE_BUCKETS = (16, 64, 256, 1024)


def innovations(x: np.ndarray, phi, theta):
    """The innovations recursion for arrays of (phi, theta); return S, L, m, r per candidate.

    Vectorised over candidates: ``variance_ratios`` gives r_t until it reaches 1,
    and ``linear_scan`` every one-step mean m_t, since
    ``m_(t+1) = -(theta / r_t) m_t + (phi + theta / r_t) x_t``. Candidates are
    sorted by ``settle_steps`` and their ratios computed per bucket.
    """
    x = np.asarray(x, dtype=float)
    phi = np.atleast_1d(np.asarray(phi, dtype=float))
    theta = np.atleast_1d(np.asarray(theta, dtype=float))
    n = x.size
    steps = settle_steps(phi, theta, n)
    order = np.argsort(steps, kind="stable")
    phi, theta, steps = phi[order], theta[order], steps[order]
    cuts = [0, *np.searchsorted(steps, SETTLE_BUCKETS, side="right"), phi.size]
    groups = [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
    excesses = [variance_ratios(phi[a:b], theta[a:b], n) for a, b in groups]
    heads = [1.0 + e for e in excesses]
    gain = np.repeat(theta[:, None], n, axis=1)
    log_r = np.zeros(phi.size)
    r_end = np.ones(phi.size)
    for (a, b), excess, head in zip(groups, excesses, heads):
        c = min(head.shape[1], n)
        gain[a:b, :c] = theta[a:b, None] / head[:, :c]
        log_r[a:b] = np.sum(np.log1p(excess[:, :c]), axis=1)
        if head.shape[1] > n:
            r_end[a:b] = head[:, n]
    m = linear_scan(-gain, (phi[:, None] + gain) * x[None, :])
    v = x[None, :] - m[:, :n]
    sq = v * v
    for (a, b), head in zip(groups, heads):
        c = min(head.shape[1], n)
        sq[a:b, :c] /= head[:, :c]
    s = np.sum(sq, axis=1)
    back = np.empty_like(order)
    back[order] = np.arange(order.size)
    return s[back], log_r[back], m[back, n], r_end[back]


def innovations_scalar(x, phi: float, theta: float):
    """The same recursion for one candidate in plain floats (fast for refinement)."""
    t2 = theta * theta
    r = (1.0 + 2.0 * phi * theta + t2) / (1.0 - phi * phi)
    m = 0.0
    s = 0.0
    log_r = 0.0
    log = math.log
    for xt in x:
        v = xt - m
        s += v * v / r
        log_r += log(r)
        m = phi * xt + (theta / r) * v
        r = 1.0 + t2 - t2 / r
    return s, log_r, m, r


def profile_loglik(s, log_r, n: int):
    """Log-likelihood with sigma2 at its maximising value S / n."""
    sigma2 = s / n
    return -0.5 * n * (np.log(2.0 * np.pi * sigma2) + 1.0) - 0.5 * log_r


def evaluate(x, phi: float, theta: float) -> dict:
    """Likelihood, innovation variance and end state of fixed coefficients."""
    x = [float(v) for v in x]
    n = len(x)
    if n == 0:
        return {"sigma2": None, "loglik": None, "next_mean": None, "next_var_ratio": None}
    s, log_r, m, r = innovations_scalar(x, phi, theta)
    sigma2 = s / n
    if not sigma2 > 0:
        return {"sigma2": sigma2, "loglik": None, "next_mean": m, "next_var_ratio": r}
    loglik = -0.5 * n * (math.log(2.0 * math.pi * sigma2) + 1.0) - 0.5 * log_r
    return {"sigma2": sigma2, "loglik": loglik, "next_mean": m, "next_var_ratio": r}


def theta_sums(products: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """The sums over a series from which ``ridge_loglik`` takes the likelihood for any phi: six rows, a column per theta.

    Let ``u_t = x_t - theta u_(t-1)`` from zero. With zero values before the series, the residuals are ``x_t - (phi + theta) u_(t-1)``.
    The true innovations differ from them by ``g_t = (-theta)^(t-1)`` times one start value. So only sums of products of x, u and
    g are needed. They are power series in -theta whose coefficients, ``products`` (from ``lagged_products``), don't depend on it.
    """
    n, a = len(products), -theta
    powers = np.ones((len(a), n))
    factor, reach = a[:, None], 1
    while reach < n:
        powers[:, reach:2 * reach] = factor * powers[:, :min(reach, n - reach)]
        factor, reach = np.where(np.abs(factor) > 1e-100, factor * factor, 0.0), 2 * reach
    xx = products[0, 0]
    xu, gx, last = (powers @ products[:, 1:]).T  # last: u_n
    room = (1.0 - theta) * (1.0 + theta)
    final, x_n = powers[:, -1] * a, products[-1, 2]
    before = (last - x_n) / np.where(a == 0, 1.0, a)  # u_(n-1)
    uu = (xx + 2.0 * a * xu - last * last) / room
    gu = a * (gx - powers[:, -1] * x_n - final * before) / room
    with np.errstate(divide="ignore"):
        gg = -np.expm1(n * np.log1p(-room)) / room
    return np.stack([np.full(len(a), xx), xu, uu, gx, gu, gg])


def lagged_products(x: np.ndarray) -> np.ndarray:
    """Columns: sum of x_t x_(t-k) for k = 0 .. n - 1, the same one lag further, the series, and the series reversed."""
    lags = np.correlate(x, x, "full")[x.size - 1:]
    return np.stack([lags, np.r_[lags[1:], 0.0], x, x[::-1]], axis=1)


def ridge_loglik(n: int, sums: np.ndarray, theta: np.ndarray, excess: np.ndarray) -> np.ndarray:
    """Exact profile log-likelihood at (theta, s = phi + theta); -inf outside the square. ``sums`` has the shape of ``theta`` beside its rows."""
    phi = excess - theta
    inside = (np.abs(phi) <= BOUND) & (np.abs(theta) <= BOUND)
    xx, xu, uu, gx, gu, gg = sums
    start = excess * excess / (1.0 - np.where(inside, phi, 0.0) ** 2)  # variance of the start value over sigma2
    left = xx - 2.0 * excess * xu + excess * excess * uu - start * (gx - excess * gu) ** 2 / (1.0 + start * gg)
    with np.errstate(divide="ignore", invalid="ignore"):
        value = profile_loglik(left, np.log1p(start * gg), n)
    return np.where(inside & np.isfinite(value), value, -np.inf)


def refine(products: np.ndarray, z: np.ndarray, w: np.ndarray, first_step: float, tol: float = 3e-6) -> tuple[float, float]:
    """The best (phi, theta) reached from starts theta = tanh(z), phi = tanh(w), all climbing at once.

    Each round tries seven values of z around every start, each at its best w, which costs next to nothing once the sums of
    a theta are known. The distance between them doubles where the best value lies at the end. Otherwise the start moves to the
    top of the parabola through the best three, and the distance shrinks.
    Starts that can't catch up with the best one any more are dropped.
    """
    n, offsets, fine = len(products), np.arange(-3.0, 4.0), np.linspace(-1.0, 1.0, 17)
    step = np.full(len(z), first_step)
    for _ in range(200):
        tried = np.clip(z[:, None] + step[:, None] * offsets, -EDGE, EDGE)
        theta = np.tanh(tried).ravel()
        sums = theta_sums(products, theta)[:, :, None]
        best, reach = np.repeat(w, len(offsets)), np.repeat(6.0 * step, len(offsets))
        for _ in range(3):
            near = np.clip(best[:, None] + reach[:, None] * fine, -EDGE, EDGE)
            found = ridge_loglik(n, sums, theta[:, None], np.tanh(near) + theta[:, None])
            top = np.argmax(found, axis=1)
            best, found, reach = near[np.arange(len(theta)), top], found[np.arange(len(theta)), top], reach / 6.0
        found, best = found.reshape(tried.shape), best.reshape(tried.shape)
        top, rows = np.argmax(found, axis=1), np.arange(len(z))
        z, w, value = tried[rows, top], best[rows, top], found[rows, top]
        if step.max() <= tol:
            break
        ahead = np.flatnonzero(value >= value.max() - 2.0 * n * step * step - 1e-9)
        inner = np.clip(top, 1, 5)
        below, here, above = (found[rows, inner + i] for i in (-1, 0, 1))
        bend = np.where((inner == top) & (np.abs(z) < EDGE), 2.0 * here - below - above, 0.0)
        shift = np.clip(np.where(bend > 0, (above - below) / (2.0 * np.where(bend > 0, bend, 1.0)), 0.0), -1.0, 1.0)
        z, w = z + shift * step, w + shift * (best[rows, inner + 1] - best[rows, inner - 1]) / 2.0
        step = np.where((inner != top) & (np.abs(z) < EDGE), 2.0 * step, step / np.where(bend > 0, 10.0, 3.0))
        _, own = np.unique(np.round(np.stack([z, w])[:, ahead] / step.min()), axis=1, return_index=True)  # starts that met go on as one
        z, w, step = (v[ahead[own]] for v in (z, w, step))
    i = int(np.argmax(value))
    return float(np.tanh(w[i])), float(np.tanh(z[i]))


def fit_arma11(x, margin: float = 10.0) -> dict:
    """Maximum-likelihood ARMA(1,1) of one series.

    A grid that is even in artanh(theta) and artanh(phi), and so dense towards +/-1, finds the basins. Every local maximum
    of the grid within ``margin`` log-likelihood units of the best is climbed. Returns status 'failed' with NULL
    parameters for fewer than ``MIN_OBS`` values or a constant series.
    """
    x = np.asarray(x, dtype=float)
    n = int(x.size)
    failed = {"status": "failed", "n_obs": n, "phi": None, "theta": None, "sigma2": None,
              "loglik": None, "next_mean": None, "next_var_ratio": None}
    if n < MIN_OBS or not np.all(np.isfinite(x)) or np.all(x == x[0]):
        return failed
    products = lagged_products(x / np.abs(x).max())
    axis = np.linspace(-EDGE, EDGE, 109)
    theta = np.tanh(axis)
    grid = ridge_loglik(n, theta_sums(products, theta)[:, :, None], theta[:, None], theta[:, None] + theta[None, :])
    size = len(axis)
    padded = np.pad(grid, 1, constant_values=-np.inf)
    around = np.max([padded[1 + i:1 + i + size, 1 + j:1 + j + size] for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j], axis=0)
    peaks = np.argwhere((grid >= around) & (grid >= grid.max() - margin) & np.isfinite(grid))
    if not len(peaks):
        return failed
    phi, theta = refine(products, axis[peaks[:, 0]], axis[peaks[:, 1]], (axis[1] - axis[0]) / 3.0)
    return {"status": "ok", "n_obs": n, "phi": phi, "theta": theta, **evaluate(x, phi, theta)}


def forecast_moments(phi: float, theta: float, sigma2: float, next_mean: float,
                     next_var_ratio: float, horizon: int):
    """Mean and variance of the h-step forecasts, h = 1..horizon, from a model's end state."""
    h = np.arange(1, horizon + 1)
    k = phi ** (2 * (h - 1))
    mean = next_mean * phi ** (h - 1)
    var = sigma2 * (1.0 + (phi + theta) ** 2 * (1.0 - k) / (1.0 - phi * phi) + k * (next_var_ratio - 1.0))
    return mean, var
