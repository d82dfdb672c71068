"""Seasonal ARMA(1,1) x (1,1)_s with zero mean: maximum likelihood and forecasts.

Model: ``(1 - phi B)(1 - Phi B^s) x_t = (1 + theta B)(1 + Theta B^s) e_t``,
``e_t ~ N(0, sigma2)``, all four coefficients inside (-1, 1). Multiplied out it
is an ARMA(s+1, s+1) with AR coefficients phi (lag 1), Phi (lag s), -phi Phi
(lag s+1) and MA coefficients theta, Theta, theta Theta at the same lags.

The exact Gaussian likelihood is evaluated for many coefficient sets at once.
Residuals that take all values before the series as zero differ from the true
innovations by a linear function of s + 1 start values, whose covariance has a
closed form, so each evaluation needs sums over the series and one small system
of equations. Most of that depends on the MA coefficients only, so the search takes it
once for many AR coefficients. It alternates between grids over the plain and the
seasonal pair and climbs from the best points of both. The
filtered end state, from which forecasts start, comes from a Kalman filter in
Harvey's state-space form. Every series here is one training window, so these
run inside one task per series.
"""

from __future__ import annotations

import math

import numpy as np

from quotecast.functions.arma import BOUND, EDGE, MIN_OBS, linear_scan

#: Coefficient sets evaluated at once, so that the arrays stay in the processor's cache.
CHUNK = 64


def polynomials(phi: float, theta: float, sphi: float, stheta: float, period: int):
    """AR and MA coefficient vectors (lags 1 .. period + 1) of the multiplied-out model."""
    ar = np.zeros(period + 1)
    ma = np.zeros(period + 1)
    ar[0] += phi
    ar[period - 1] += sphi
    ar[period] += -phi * sphi
    ma[0] += theta
    ma[period - 1] += stheta
    ma[period] += theta * stheta
    return ar, ma


def residuals(x: np.ndarray, params: np.ndarray, period: int, plain: bool = False) -> np.ndarray:
    """Residuals of ``x`` for each row (phi, theta, Phi, Theta) of ``params``, with zero values before the series.

    They solve ``(1 + theta B)(1 + Theta B^s) e = w``, where ``w`` is the AR-filtered series, or ``x`` itself
    if ``plain``. This factorises exactly into ``u_t = w_t - Theta u_(t-s)`` (s interleaved first-order chains,
    advanced one season at a time) and ``e_t = u_t - theta e_(t-1)`` (a first-order scan).
    """
    phi, theta, sphi, stheta = (params[:, i][:, None] for i in range(4))
    n = x.size

    def lag(k):
        out = np.zeros(n)
        out[k:] = x[:-k] if k < n else 0.0
        return out[None, :]

    u = np.repeat(x[None, :], len(params), axis=0) if plain else (
        x[None, :] - phi * lag(1) - sphi * lag(period) + phi * sphi * lag(period + 1))
    for start in range(period, n, period):
        stop = min(start + period, n)
        u[:, start:stop] -= stheta * u[:, start - period:stop - period]
    return linear_scan(np.broadcast_to(-theta, u.shape).copy(), u)[:, 1:]


def autocovariances(params: np.ndarray, period: int) -> np.ndarray:
    """Autocovariances at lags 0 .. period of each coefficient set, in units of sigma2.

    The model is the product of an ARMA(1,1) and one in steps of the period, so its autocovariances are
    sums over products of theirs, which are geometric beyond the first terms.
    """
    phi, theta, sphi, stheta = (params[:, i][:, None] for i in range(4))
    zero, first = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2), (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    szero, sfirst = (1 + 2 * sphi * stheta + stheta ** 2) / (1 - sphi ** 2), (1 + sphi * stheta) * (sphi + stheta) / (1 - sphi ** 2)
    k = np.arange(1, period + 1)
    own = np.concatenate([zero, first * phi ** (k - 1)], axis=1)
    later = first * sfirst / (1 - phi ** period * sphi)
    k = np.arange(period)
    gamma = np.empty((len(params), period + 1))
    gamma[:, :period] = own[:, :period] * szero + later * (phi ** (period - 1 - k) + phi ** (period - 1 + k))
    gamma[:, period:] = own[:, period:] * szero + zero * sfirst + later * (sphi * phi ** (period - 1) + phi ** (2 * period - 1))
    return gamma


def start_covariance(params: np.ndarray, period: int) -> np.ndarray:
    """Covariance of the s + 1 start values, by which the values before the series enter it."""
    size = period + 1
    i = np.arange(size)
    out = autocovariances(params, period)[:, np.abs(i[:, None] - i)]
    for axis in (1, 2):  # filter both sides by the AR part, as far as it reaches into the series
        view = out if axis == 1 else out.transpose(0, 2, 1)
        own = view.copy()
        view[:, 1:] -= params[:, 0, None, None] * own[:, :-1]
        view[:, period:] -= params[:, 2, None, None] * own[:, :1]
    ma = np.zeros((len(params), size, size))
    ma[:, i, i] = 1.0
    ma[:, i[1:], i[:-1]] = params[:, 1, None]
    ma[:, period, 0] += params[:, 3]
    return out - ma @ ma.transpose(0, 2, 1)


def profile_loglik(x: np.ndarray, params: np.ndarray, period: int) -> np.ndarray:
    """Exact log-likelihood of each coefficient set with sigma2 at its maximising value; -inf outside the bounds."""
    out = np.full(len(params), -np.inf)
    inside = np.flatnonzero((np.abs(params) <= BOUND).all(axis=1))
    for start in range(0, len(inside), CHUNK):
        rows = inside[start:start + CHUNK]
        out[rows] = profile(x, params[rows], period)[0]
    return out


def profile(x: np.ndarray, params: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """(log-likelihood, maximising sigma2) of each coefficient set; coefficients must be inside the bounds."""
    n, size = x.size, min(period + 1, x.size)
    e = residuals(x, params, period)
    impulse = np.zeros(n)
    impulse[0] = 1.0
    g = residuals(impulse, params, period, plain=True)
    # Products of the responses to start values i and i + d, and of each response with the residuals.
    gram = np.empty((len(params), size, size))
    for d in range(size):
        least = n - size + 1
        sums = np.einsum("kt,kt->k", g[:, :least], g[:, d:d + least])[:, None] if d + least <= n else np.zeros((len(params), 1))
        tail = np.cumsum(g[:, least:n - d] * g[:, least + d:], axis=1)
        i = np.arange(size - d)
        gram[:, i, i + d] = gram[:, i + d, i] = np.concatenate([sums, sums + tail], axis=1)[:, ::-1]
    cross = np.stack([np.einsum("kt,kt->k", g[:, :n - j], e[:, j:]) for j in range(size)], axis=1)
    cov = start_covariance(params, period)[:, :size, :size]
    system = np.eye(size) + gram @ cov
    with np.errstate(all="ignore"):
        sign, log_det = np.linalg.slogdet(system)
        explained = np.einsum("kj,kj->k", cross, (cov @ np.linalg.solve(system, cross[:, :, None]))[:, :, 0])
        left = np.einsum("kt,kt->k", e, e) - explained
        value = -0.5 * n * (np.log(2 * np.pi * left / n) + 1.0) - 0.5 * log_det
    return np.where((sign > 0) & np.isfinite(value), value, -np.inf), left / n


def undo_ma(values: np.ndarray, theta: np.ndarray, stheta: np.ndarray, period: int, block: int = 32) -> np.ndarray:
    """Solve ``(1 + theta B)(1 + Theta B^s) e = values`` along the first axis; the last axis has one column per coefficient pair."""
    n, u = len(values), np.zeros((-(-len(values) // block), block, *values.shape[1:]))
    flat = u.reshape(-1, *values.shape[1:])
    flat[:n] = values
    for start in range(period, n, period):
        stop = min(start + period, n)
        flat[start:stop] -= stheta * flat[start - period:stop - period]
    for i in range(1, block):  # all blocks at once, then what each hands on to the next
        u[:, i] -= theta * u[:, i - 1]
    powers = (-theta) ** np.arange(1, block + 1).reshape(-1, *[1] * (values.ndim - 1))
    for i in range(1, len(u)):
        u[i] += powers * u[i - 1, -1]
    return flat[:n]


class SharedSums:
    """What the likelihood of a series needs for given (theta, Theta), so that any (phi, Phi) costs next to nothing.

    ``profile`` describes the likelihood by ``gram``, ``cross`` and the start covariance V. The first two follow from the
    series and the MA part, up to a weighted sum of four lags. V is ``kappa K + Z S Z'``: K is the covariance of
    an MA(1) with theta, ``kappa = (Phi + Theta)^2 / (1 - Phi^2)``, and Z has only three columns. In a basis in which both K and
    ``gram`` are diagonal, determinant and solution need sums over s + 1 values and a system of three equations.
    """

    def __init__(self, x: np.ndarray, theta: np.ndarray, stheta: np.ndarray, period: int):
        n, size = len(x), min(len(x), period + 1)
        lags = (0, 1, period, period + 1)
        shifted = np.stack([np.r_[np.zeros(min(lag, n)), x[:max(n - lag, 0)]] for lag in lags])
        start = np.zeros((n, 2, len(theta)))
        start[:, 0], start[0, 1] = x[:, None], 1.0
        ahead = undo_ma(start, theta, stheta, period)
        # The transposed filter runs backwards in time. It turns products with all responses into single values.
        back = np.zeros((n, 5, len(theta)))
        for i, lag in enumerate(lags):
            back[:max(n - lag, 0), i] = ahead[:max(n - lag, 0), 0][::-1]
        back[:, 4] = ahead[::-1, 1]
        back = undo_ma(back, theta, stheta, period)[::-1]
        gram, last = np.empty((size, size, len(theta))), ahead[::-1, 1]
        gram[0] = gram[:, 0] = back[:size, 4]
        for i in range(1, size):
            gram[i, i:] = gram[i:, i] = gram[i - 1, i - 1:-1] - last[i - 1] * last[i - 1:size - 1]
        root = np.linalg.cholesky(gram.transpose(2, 0, 1))
        i = np.arange(size)
        band = np.zeros((len(theta), size, size))
        band[:, i, i] = 1 + theta[:, None] ** 2
        band[:, i[1:], i[:-1]] = band[:, i[:-1], i[1:]] = theta[:, None]
        self.values, basis = np.linalg.eigh(root.transpose(0, 2, 1) @ band @ root)
        self.turn = (root @ basis).transpose(0, 2, 1)
        cross = np.linalg.solve(root, back[:size, :4].transpose(2, 0, 1))
        self.cross = basis.transpose(0, 2, 1) @ cross
        self.rest = np.tensordot(shifted, back[:, :4], (1, 0)).transpose(2, 0, 1) - cross.transpose(0, 2, 1) @ cross
        self.n, self.size, self.period, self.theta, self.stheta = n, size, period, theta, stheta

    def loglik(self, rows: np.ndarray, phi: np.ndarray, sphi: np.ndarray) -> np.ndarray:
        """Exact log-likelihood of each (phi, Phi) with the MA pair of that row, sigma2 at its maximising value."""
        s, size, theta, stheta = self.period, self.size, self.theta[rows], self.stheta[rows]
        excess, sexcess, room = phi + theta, sphi + stheta, 1 - phi ** 2
        kappa = sexcess ** 2 / (1 - sphi ** 2)
        first = (1 + sphi * stheta) * sexcess / (1 - sphi ** 2)
        far = (1 + phi * theta) * excess * first / (1 - phi ** s * sphi)
        inner = np.zeros((len(rows), 3, 3))
        inner[:, 0, 0] = (1 + kappa) * excess ** 2 / room - kappa * theta ** 2 + 2 * far * phi ** (s - 1) / room
        inner[:, 0, 1] = inner[:, 1, 0] = theta ** 2 * sexcess + theta * phi * first + far * sphi * phi ** (s - 1)
        inner[:, 1, 1] = -kappa * (1 + (theta * sphi) ** 2)
        inner[:, 0, 2] = inner[:, 2, 0] = far

        turn = self.turn[rows]
        season = turn[:, :, s] if size > s else np.zeros((len(rows), size))
        powers = phi[:, None] ** np.arange(s - 2, -1, -1)[:size - 1]
        lags = np.stack([np.ones(len(rows)), -phi, -sphi, phi * sphi], axis=1)
        columns = np.stack([turn[:, :, 0] - sphi[:, None] * season, season, (turn[:, :, 1:s] @ powers[:, :, None])[:, :, 0],
                            (self.cross[rows] @ lags[:, :, None])[:, :, 0]], axis=1)
        weights = 1 / (1 + kappa[:, None] * self.values[rows])
        products = (columns * weights[:, None]) @ columns.transpose(0, 2, 1)
        system, against = np.eye(3) + inner @ products[:, :3, :3], products[:, :3, 3]
        with np.errstate(all="ignore"):
            det = np.linalg.det(system)
            usable = np.isfinite(det) & (det > 0)
            system[~usable] = np.eye(3)
            explained = np.einsum("ki,ki->k", against, np.linalg.solve(system, inner @ against[:, :, None])[:, :, 0])
            left = np.einsum("ki,kij,kj->k", lags, self.rest[rows], lags) + products[:, 3, 3] - explained
            value = -0.5 * self.n * (np.log(2 * np.pi * left / self.n) + 1.0) - 0.5 * (np.log(det) - np.log(weights).sum(axis=1))
        return np.where(usable & np.isfinite(value), value, -np.inf)


def search_loglik(x: np.ndarray, places: np.ndarray, period: int) -> np.ndarray:
    """Log-likelihood at places whose last axis holds artanh of (phi, theta, Phi, Theta)."""
    params = np.tanh(places).reshape(-1, 4)
    ma, rows = np.unique(params[:, [1, 3]], axis=0, return_inverse=True)
    return SharedSums(x, ma[:, 0], ma[:, 1], period).loglik(rows.ravel(), params[:, 0], params[:, 2]).reshape(places.shape[:-1])


def pair_grid() -> np.ndarray:
    """Rows (ar, ma): dense towards the edges and around cancelling pairs, where narrow peaks lie. They share few values of ma."""
    side = 1 - np.array([1e-6, 1e-5, 1e-4, 1e-3, 5e-3, 0.02, 0.05, 0.12, 0.25, 0.45, 0.7])
    gap = np.array([1e-3, 4e-3, 0.015, 0.04, 0.1, 0.22, 0.45, 0.8, 1.2, 1.7])
    ma, excess = (v.ravel() for v in np.meshgrid(np.r_[-side, 0.0, side], np.r_[-gap, 0.0, gap], indexing="ij"))
    return np.stack([excess - ma, ma], axis=1)[np.abs(excess - ma) < 1]


def coefficients(points: np.ndarray) -> np.ndarray:
    """(phi, theta, Phi, Theta) of points (phi, phi + theta, Phi, Phi + Theta)."""
    return np.stack([points[:, 0], points[:, 1] - points[:, 0], points[:, 2], points[:, 3] - points[:, 2]], axis=1)


#: Offsets at which a climb takes the likelihood for its slopes and bends: none, each coordinate up and down, two at once.
WIDTH = 3e-3
TWO = np.array([(i, j) for i in range(4) for j in range(i)])
AROUND = WIDTH * np.r_[np.zeros((1, 4)), np.eye(4), -np.eye(4), np.eye(4)[TWO].sum(axis=1)]


def climb(x: np.ndarray, points: np.ndarray, period: int, rounds: int = 60, tol: float = 1e-9) -> tuple[np.ndarray, float]:
    """Best point (phi, phi + theta, Phi, Phi + Theta) reached from several starts, by Newton steps on the scale artanh(coefficient).

    Each round tries steps of four lengths. Starts stop when they gain less than ``tol`` times the squared length of the
    series, fall far behind or meet another.
    """
    places = np.arctanh(np.clip(coefficients(points), -BOUND, BOUND))
    reach, best, most, i = np.full(len(places), 0.5), places[0], -np.inf, np.arange(4)
    for turn in range(rounds):
        near = search_loglik(x, np.clip(places[:, None] + AROUND, -EDGE, EDGE), period)
        here, up, down, both = near[:, 0], near[:, 1:5], near[:, 5:9], near[:, 9:]
        with np.errstate(invalid="ignore"):
            slope, bend = (up - down) / (2 * WIDTH), np.zeros((len(places), 4, 4))
            bend[:, i, i] = (up + down - 2 * here[:, None]) / WIDTH ** 2
            bend[:, TWO[:, 0], TWO[:, 1]] = bend[:, TWO[:, 1], TWO[:, 0]] = (both - up[:, TWO[:, 0]] - up[:, TWO[:, 1]] + here[:, None]) / WIDTH ** 2
        slope, bend = (np.where(np.isfinite(v), v, 0.0) for v in (slope, bend))
        sizes, axes = np.linalg.eigh(bend)
        along = np.einsum("kij,ki->kj", axes, slope)
        newton = along / np.maximum(np.abs(sizes), 1e-6)
        lengths = reach[:, None] * np.array([1 / 16, 1 / 4, 1.0, 4.0])
        steps = np.clip(newton[:, None], -lengths[:, :, None], lengths[:, :, None])
        tried = np.clip(places[:, None] + np.einsum("kij,ktj->kti", axes, steps), -EDGE, EDGE)
        found, rows = search_loglik(x, tried, period), np.arange(len(places))
        top = np.argmax(found, axis=1)
        better = found[rows, top] > here
        places, value = np.where(better[:, None], tried[rows, top], places), np.where(better, found[rows, top], here)
        reach = np.where(better, np.clip(lengths[rows, top], 1e-3, 4.0), reach / 32)
        if value.max() > most:
            best, most = places[np.argmax(value)], value.max()
        hopeful = np.abs(along * np.clip(newton, -0.5, 0.5)).sum(axis=1) > tol * len(x) ** 2
        going = np.where(better, found[rows, top] - here > tol * len(x) ** 2, hopeful & (reach > 1e-4))
        going = np.flatnonzero(going & (value > most - (6.0 if turn < 4 else 2.0 if turn < 8 else 0.3)))
        if not len(going):
            break
        _, own = np.unique(np.round(np.clip(places[going], -4, 4) / 0.05), axis=0, return_index=True)
        places, reach = places[going[own]], reach[going[own]]
    phi, theta, sphi, stheta = np.tanh(best)
    return np.array([phi, phi + theta, sphi, sphi + stheta]), float(most)


def peaks(values: np.ndarray, params: np.ndarray, most: int, pairs: tuple[int, ...] = (0, 2)) -> np.ndarray:
    """The best coefficient sets, none of them close to a better one in the pairs that start at the given columns."""
    scaled = np.concatenate([np.stack([np.clip(np.arctanh(params[:, i + 1]), -4, 4), 3 * (params[:, i] + params[:, i + 1])], axis=1) for i in pairs], axis=1)
    left, chosen = np.where(np.isfinite(values), values, -np.inf), []
    while len(chosen) < most and left.max() > -np.inf:
        chosen.append(int(np.argmax(left)))
        left[np.abs(scaled - scaled[chosen[-1]]).max(axis=1) <= 0.6] = -np.inf
    return params[chosen]


def estimate(x: np.ndarray, period: int, starts: int | None = None) -> np.ndarray:
    """Maximum-likelihood estimate of (phi, theta, Phi, Theta).

    The best points of a grid over one pair are combined with a grid over the other pair, twice. Then the best plain pairs
    are combined with the best seasonal ones, and the climb starts from the best of all. Series of few seasons have many peaks
    of similar height, so more of them are climbed.
    """
    starts = starts or (24 if len(x) >= 5 * period else 120)
    x = x / np.sqrt(np.mean(x * x))
    grid, best = pair_grid(), np.zeros((1, 4))
    seen, values = best, search_loglik(x, best, period)

    def look(params):
        return np.concatenate([seen, params]), np.concatenate([values, search_loglik(x, np.arctanh(params), period)])

    for part in (slice(0, 2), slice(2, 4), slice(0, 2)):
        tried = np.repeat(best, len(grid), axis=0)
        tried[:, part] = np.tile(grid, (len(best), 1))
        seen, values = look(tried)
        best = peaks(values, seen, 4)
    plain, seasonal = (peaks(values, seen, 8, (i,))[:, i:i + 2] for i in (0, 2))
    seen, values = look(np.concatenate([np.repeat(plain, len(seasonal), axis=0), np.tile(seasonal, (len(plain), 1))], axis=1))
    first = peaks(values, seen, starts)
    first[:, [1, 3]] += first[:, [0, 2]]
    point, _ = climb(x, first, period)
    return coefficients(point[None])[0]


def state_space(ar: np.ndarray, ma: np.ndarray):
    """Transition T and disturbance loading R of Harvey's form (state size len(ar) + 1)."""
    r = max(ar.size, ma.size + 1)
    T = np.zeros((r, r))
    T[:ar.size, 0] = ar
    T[:-1, 1:] = np.eye(r - 1)
    R = np.zeros(r)
    R[0] = 1.0
    R[1:ma.size + 1] = ma
    return T, R


def stationary_covariance(T: np.ndarray, R: np.ndarray) -> np.ndarray:
    """P solving P = T P T' + R R' (unit innovation variance)."""
    r = T.shape[0]
    lhs = np.eye(r * r) - np.kron(T, T)
    return np.linalg.solve(lhs, np.outer(R, R).ravel()).reshape(r, r)


def kalman(x: np.ndarray, T: np.ndarray, R: np.ndarray):
    """Exact concentrated likelihood and end state; covariances are in units of sigma2.

    Once the state covariance stops changing, the gain is constant and only
    the state mean is updated.
    """
    r = T.shape[0]
    a = np.zeros(r)
    P = stationary_covariance(T, R)
    RR = np.outer(R, R)
    ss = 0.0
    log_f = 0.0
    steady = False
    for xt in x:
        if not steady:
            F = P[0, 0]
            K = T @ P[:, 0] / F
            P_next = T @ P @ T.T + RR - np.outer(K, K) * F
            if np.max(np.abs(P_next - P)) < 1e-13:
                steady = True
            P = P_next
        v = xt - a[0]
        ss += v * v / F
        log_f += math.log(F)
        a = T @ a + K * v
    n = x.size
    sigma2 = ss / n
    loglik = -0.5 * n * (math.log(2 * math.pi * sigma2) + 1.0) - 0.5 * log_f
    return sigma2, loglik, a, P


def fit(x, period: int = 26, end_state: bool = True) -> dict:
    """Fit one series; status 'failed' with NULL estimates when it is too short or constant.

    The Kalman filter runs only if its ``end_state`` is wanted.
    """
    x = np.asarray(x, dtype=float)
    n = int(x.size)
    failed = {"status": "failed", "n_obs": n, "phi": None, "theta": None, "seasonal_phi": None,
              "seasonal_theta": None, "sigma2": None, "loglik": None, "state": None, "state_cov": None}
    if n < MIN_OBS or not np.all(np.isfinite(x)) or np.all(x == x[0]):
        return failed
    phi, theta, sphi, stheta = (float(v) for v in estimate(x, period))
    loglik, sigma2 = (float(v[0]) for v in profile(x, np.array([[phi, theta, sphi, stheta]]), period))
    fitted = {**failed, "status": "ok", "phi": phi, "theta": theta, "seasonal_phi": sphi,
              "seasonal_theta": stheta, "sigma2": sigma2, "loglik": loglik}
    if end_state:
        _, _, a, P = kalman(x, *state_space(*polynomials(phi, theta, sphi, stheta, period)))
        fitted.update(state=a.tolist(), state_cov=(P * sigma2).ravel().tolist())
    return fitted


def path_moments(x, params, period: int, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Means of the next ``horizon`` values given the whole series, and their variances in units of sigma2.

    ``params`` are (phi, theta, Phi, Theta). The start values have a normal distribution given the series. The
    model is followed on with innovations of zero, once for the observed values and once for each start value,
    on which the past innovations depend.
    """
    x = np.asarray(x, dtype=float)
    coefs = np.asarray([params], dtype=float)
    n, lags = x.size, period + 1
    size = min(lags, n)
    impulse = np.zeros(n)
    impulse[0] = 1.0
    g = residuals(impulse, coefs, period, plain=True)[0]
    response = np.stack([np.r_[np.zeros(min(j, n)), g[:max(n - j, 0)]] for j in range(lags)], axis=1)
    e = residuals(x, coefs, period)[0]
    cov = start_covariance(coefs, period)[0]
    gram = response[:, :size].T @ response[:, :size]
    gain = cov[:, :size] @ np.linalg.inv(np.eye(size) + gram @ cov[:size, :size])
    mean, left = gain @ (response[:, :size].T @ e), cov - gain @ gram @ cov[:size]

    ar, ma = polynomials(*coefs[0], period)
    values, shocks = np.zeros((lags + n + horizon, lags + 1)), np.zeros((lags + n + horizon, lags + 1))
    values[lags:lags + n, 0] = x
    shocks[lags:lags + n, 0], shocks[lags:lags + n, 1:] = e, -response
    for t in range(n, n + horizon):
        before = np.arange(t + lags - 1, t - 1, -1)
        values[t + lags] = ar @ values[before] + ma @ shocks[before]
        if t < lags:
            values[t + lags, 1 + t] += 1.0
    ahead = values[lags + n:]
    # The weights of past innovations in a value are the residuals of an impulse when AR and MA parts swap places.
    weights = residuals(np.r_[1.0, np.zeros(horizon)], -coefs[:, [1, 0, 3, 2]], period)[0][:horizon]
    own = np.cumsum(weights ** 2)
    return ahead[:, 0] + ahead[:, 1:] @ mean, own + np.einsum("hi,ij,hj->h", ahead[:, 1:], left, ahead[:, 1:])


def forecast(phi: float, theta: float, sphi: float, stheta: float, sigma2: float, state, state_cov,
             period: int, horizon: int):
    """Mean and variance of each h-step return forecast, and the variance of their running sum.

    The running-sum variance gives a proper interval for log-price changes:
    forecast errors of successive steps are correlated, so it is built from the
    cumulated MA(infinity) weights rather than by adding step variances.
    """
    T, R = state_space(*polynomials(phi, theta, sphi, stheta, period))
    r = T.shape[0]
    a = np.asarray(state, dtype=float)
    P = np.asarray(state_cov, dtype=float).reshape(r, r)
    RR = np.outer(R, R) * sigma2
    means, variances = [], []
    for _ in range(horizon):
        means.append(a[0])
        variances.append(P[0, 0])
        a = T @ a
        P = T @ P @ T.T + RR
    # Sum of steps 1..h: the state part loads (Z + Z T + ... + Z T^(h-1)) on the
    # predicted state; a later shock e_(n+1+j) loads psi_0 + ... + psi_(h-1-j).
    cov = np.asarray(state_cov, dtype=float).reshape(r, r)
    loads, psi = [], []
    Tk, impulse = np.eye(r), R.copy()
    for _ in range(horizon):
        loads.append(Tk[0])
        psi.append(impulse[0])
        Tk, impulse = T @ Tk, T @ impulse
    loads, partial = np.cumsum(loads, axis=0), np.cumsum(psi)
    sums = []
    for h in range(1, horizon + 1):
        from_state = loads[h - 1] @ cov @ loads[h - 1]
        sums.append(from_state + sigma2 * float(np.sum(partial[:h - 1] ** 2)))
    return np.array(means), np.array(variances), np.array(sums)
